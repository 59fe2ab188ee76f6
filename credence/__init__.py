"""credence: binary classification of tabular records on Spark.

The package loads and cleans labelled tables, makes repeatable train,
validation and test splits, derives features from a table's schema while
tolerating missing and unseen values, trains and compares tree ensembles
and neural networks with MLlib, scores new rows, and reports class balance,
probabilities, confusion counts and errors as DataFrames.

Importing the package starts nothing; every function takes the
SparkSession or DataFrames it works on.
"""

__version__ = "0.1.0"
