"""Analysis tables as functions of (spark, folder of input tables), and the whole jobs."""
