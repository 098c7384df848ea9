"""Jobs over a corpus store folder, one function of (spark, base) each."""
