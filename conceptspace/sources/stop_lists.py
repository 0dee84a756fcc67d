"""The built-in English stop list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

# Name used to select this list in jobs and on the command line.
ENGLISH = "english"

# English function words of three or more letters; shorter words are never terms.
ENGLISH_STOP_WORDS = """
    about above after again against all and any are because been before being below between both
    but cannot could did does doing down during each few for from further had has have having her
    here hers herself him himself his how into its itself more most myself nor not off once only
    other ought our out over own same she should some such than that the their theirs them
    themselves then there these they this those through too under until very was were what when
    where which while who whom why with would you your yours yourself yourselves
""".split()


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return the built-in lowercase stop words as a DataFrame with a ``value`` column."""
    words = explode(split(lit(" ".join(ENGLISH_STOP_WORDS)), " "))
    return spark.range(0, 1, numPartitions=1).select(words.alias("value"))
