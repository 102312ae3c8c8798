"""The jobs: each is a function from catalog tables to a lazy DataFrame."""
