"""Posts that reached the feed only inside the retweets and quotes of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.operators import records
from feedlang.sources.tables import landed_lines
from feedlang.storage import fresh_folder, write_table

# Where a record may hold another post. If one line holds a post twice, the earlier place counts.
EMBEDDED_IN = (("retweeted_status",), ("quoted_status",), ("retweeted_status", "quoted_status"))
_POST_FIELDS = ("id_str", "text", "lang")


def recover_embedded_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Recover English and Spanish posts that the feed holds only inside retweets and quotes.

    Posts that the parse keeps anyway are left out, and so are those whose authors deleted them. Writes and returns
    ``id_str, line_id, tweet, lang``, one row per post, taken from the lowest line that holds a copy.

    Every line is parsed once into all that it says about post ids: copies, parsed posts and deletions. One
    aggregation by id then decides. It is combined in each task first, so a post that was shared a million
    times costs one row a task.
    """
    paths = {(*place, field): f"{field}_{at}" for at, place in enumerate(EMBEDDED_IN) for field in _POST_FIELDS}
    own = {"id_str": "id_str", "text": "text", "lang": "lang", ("delete", "status", "id_str"): "deleted_id"}
    lines = records.extract_fields(landed_lines(spark, folder).select("line_id", "value"), own | paths)

    def is_kept(text: str, lang: str) -> Column:
        return F.col(text).isNotNull() & F.col(lang).isin(list(records.TARGET_LANGUAGES))

    def copy_at(place: int) -> Column:
        text, lang = f"text_{place}", f"lang_{place}"
        found = F.struct("line_id", F.lit(place).alias("place"), F.col(text).alias("tweet"), F.col(lang).alias("lang"))
        return F.struct(F.when(is_kept(text, lang), F.col(f"id_str_{place}")).alias("id_str"), found.alias("copy"))

    nothing = F.lit(None).cast("struct<line_id:bigint,place:int,tweet:string,lang:string>").alias("copy")
    known = [F.when(is_kept("text", "lang"), F.col("id_str")), F.col("deleted_id")]
    said = [copy_at(place) for place in range(len(EMBEDDED_IN))] + [F.struct(name.alias("id_str"), nothing) for name in known]
    named = lines.select(F.inline(F.filter(F.array(*said), lambda entry: entry["id_str"].isNotNull())))
    posts = named.groupBy("id_str").agg(F.min("copy").alias("copy"), F.bool_or(F.col("copy").isNull()).alias("known"))
    recovered = posts.where("not known").select("id_str", "copy.line_id", "copy.tweet", "copy.lang")
    return write_table(recovered, output or fresh_folder(spark, "recovered-posts"))
