"""Credit-risk feature engineering and feature screening on Spark.

The package builds a labelled loan population, derives borrower features as of
each loan's creation date from bank statements, bank-analysis workbooks,
financial statements, risk grades and credit-bureau reports, and measures how
well each feature ranks defaults with an exact, distributed accuracy ratio.

Every building block is a plain function over DataFrames or Columns; nothing
runs at import and no transform triggers an action unless its docstring says so.
"""

__version__ = "0.1.0"
