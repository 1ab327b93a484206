"""Row-level expressions, written as Spark SQL strings so that they stay within whole-stage codegen."""
