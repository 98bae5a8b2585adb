"""Assistant queries over the tables in a warehouse root or an export."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources.tables import read_table
