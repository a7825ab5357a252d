"""Column expressions used by the jobs: trimming, typing, time parts and the
JSON message codec.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
