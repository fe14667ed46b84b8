"""Jobs over the landed tables, each a function of ``(spark, folder)``."""
