"""Training-data operators: each takes DataFrames of documents, pages or
vectors and returns a DataFrame; `queries` binds them to stored tables."""
