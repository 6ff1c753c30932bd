"""tickframe: daily stock, fund and index quotes on Spark.

The package loads end-of-day bars, raw multi-symbol quote files and index
downloads into DataFrames, keeps one current version per symbol and day, and
computes per-symbol statistics of closing price and volume (summary, median and
interquartile range, mode, variance, histogram, kurtosis, block and sliding
averages, pairwise correlation) as DataFrames or as tab-separated text reports.

Every function takes and returns DataFrames (or a session and paths) and leaves
planning to Catalyst; nothing is collected to the driver.
"""

__all__ = ["session"]
