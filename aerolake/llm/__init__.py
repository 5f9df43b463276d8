"""Text and embedding jobs that prepare a language-model training corpus."""
