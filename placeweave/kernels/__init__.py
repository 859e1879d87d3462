"""NumPy kernels that run per Arrow batch on executors, for geometry operations that Spark does not provide."""
