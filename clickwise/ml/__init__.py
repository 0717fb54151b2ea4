"""Model training, tuning, evaluation and batch scoring on pyspark.ml.

Fits run distributed in MLlib; only model search loops and scalar metrics live
on the driver.  Features are always picked by name.
"""
