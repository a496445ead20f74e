"""Horse-racing analysis tables, exports, streams and models on Apache Spark."""
