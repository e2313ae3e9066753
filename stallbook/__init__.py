"""Sales mart, data quality and analytics for an online marketplace, on PySpark."""
