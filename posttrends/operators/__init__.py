"""DataFrame -> DataFrame operators. Nothing here starts a Spark job except
where noted (rule and stop-list loading, iterative graph algorithms)."""
