"""strata: analytics jobs over tables and streams, written as Spark DataFrame plans."""
