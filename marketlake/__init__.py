"""marketlake: a Spark-native daily ETL and warehouse for equity-market feeds.

Raw listing snapshots, market hours, landed daily-bar API responses and
sentiment-scored news become cleaned master tables and a dimensional
warehouse on Parquet, with rerun-safe incremental loads, data checks and
BI exports.  Every transform is a DataFrame -> DataFrame function; dates and
load timestamps are always arguments, the clock is never read.
"""

__version__ = "0.1.0"
