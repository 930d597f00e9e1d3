"""Jobs over the landing tables; each takes (spark, tables folder)."""
