"""Jobs over the project's tables: each takes a Spark session and a table folder."""
