"""candor: explain credit-default models on Spark DataFrames.

Everything is a function from DataFrames (and a few small model tables) to DataFrames:
prepare and split the credit tables, fit and export boosted trees and logistic
regression with MLlib, score whole tables, evaluate, and explain the predictions with
variable importance, surrogate-tree segments, partial dependence, ICE curves, Shapley
contributions and reason codes.
"""

__version__ = "0.1.0"
