"""Column expressions, plus Arrow helpers for those that Spark cannot express natively."""
