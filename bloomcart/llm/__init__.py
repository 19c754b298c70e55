"""Training-data jobs over a corpus of documents, web pages and embeddings.

Each module holds one operator (a function from DataFrames to a DataFrame) and, below it, the
job that runs the operator over a folder of tables. Nothing outside this package imports it.
"""
