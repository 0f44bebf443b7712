"""Column transforms.  Each is a native Spark expression; none needs a UDF."""
