"""Row-level expressions that use only Spark built-in functions.

The modules ending in ``_sql`` return SQL strings, because the staging models are stored in the
catalog as SQL views. Wrap these strings in ``F.expr`` or pass them to ``selectExpr`` to use them on
a DataFrame. The other modules return Columns.
"""
