"""Regression models trained with Spark.

All work that scales with the row count runs in Spark. As in MLlib's ``normal`` solver, this leaves a system
with one equation per feature. By convention, the label is the last column of all moments in this package.
"""
