"""Order-free comparison of DataFrames."""


def rows(df, columns=None):
    """Rows of a DataFrame as a sorted list of tuples."""
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)
