"""Jobs over the modelling tables: each takes (spark, folder) and returns a DataFrame."""
