"""Jobs over a lake folder, one function of (spark, lake) each, with their plain-SQL statements."""
