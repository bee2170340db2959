"""NumPy kernels that run on executors, one Arrow batch at a time.

Kernels are pickled into each job along with everything they reference, so they must not import Spark-dependent code.
"""
