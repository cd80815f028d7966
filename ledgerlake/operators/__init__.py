"""DataFrame -> DataFrame operators of the conversion, the statement tables, checks and reports."""
