"""Menu queries: search, blocked-ingredient filter and a per-restaurant menu preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import contains_any
from larder.operators import top_n_per_group
from larder.plans.cleaning import latest

# Ingredient words that exclude a menu item when its lower-cased name contains them.
BLOCKED_WORDS = (
    "porco",
    "suíno",
    "suino",
    "fígado",
    "figado",
    "coração",
    "coracao",
    "coração de galinha",
)


def latest_menu(menu_items: DataFrame, *columns: str) -> DataFrame:
    return latest(menu_items, "menu_items", columns)


def search_menu(menu_items: DataFrame, term: str) -> DataFrame:
    """Items (latest version) whose name contains ``term``, ignoring case, accents kept."""
    items = latest_menu(menu_items, "restaurant_id", "name", "price")
    hit = F.contains(F.lower("name"), F.lower(F.lit(term)))
    return items.where(hit).select("item_id", "restaurant_id", "name", "price")


# Letters of an indexed piece of a name.
PIECE = 3


def _pieces(text: Column) -> Column:
    """The different runs of ``PIECE`` letters of a text; a shorter text is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(text, at, F.lit(PIECE))))


class MenuIndex:
    """Search by name without reading the whole menu, from an index kept under ``folder``.

    The index lists, for every piece of three letters, the items whose name has
    it.  Both tables are sorted, so a search reads only the file parts that can
    hold its pieces and its candidates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def build(self, menu_items: DataFrame) -> "MenuIndex":
        """Index the latest version of every item."""
        items = latest_menu(menu_items, "restaurant_id", "name", "price")
        items = items.select("item_id", "restaurant_id", "name", "price")
        items.repartitionByRange("item_id").sortWithinPartitions("item_id").write.parquet(f"{self.folder}/items")
        named = self.spark.read.parquet(f"{self.folder}/items").where("name is not null")
        pieces = named.select(F.explode(_pieces(F.lower("name"))).alias("piece"), "item_id")
        # A frequent piece may span several files.
        in_order = pieces.repartitionByRange("piece", "item_id").sortWithinPartitions("piece", "item_id")
        in_order.write.parquet(f"{self.folder}/pieces")
        return self

    def search(self, term: str) -> DataFrame:
        """The same items as ``search_menu``: candidates that have all pieces of the term, then a look at the name."""
        items, pieces = (self.spark.read.parquet(f"{self.folder}/{t}") for t in ("items", "pieces"))
        lowered = self.spark.range(1).select(F.lower(F.lit(term)).alias("term")).first()["term"]
        if len(lowered) < PIECE:
            # Every name that contains a short term has it within one of its pieces.
            candidates = pieces.where(F.contains("piece", F.lit(lowered))).select("item_id").distinct()
        else:
            wanted = {lowered[k : k + PIECE] for k in range(len(lowered) - PIECE + 1)}
            found = pieces.where(F.col("piece").isin(*wanted)).groupBy("item_id").agg(F.count("*").alias("n"))
            candidates = found.where(F.col("n") == len(wanted)).select("item_id")
        hit = F.contains(F.lower("name"), F.lit(lowered))
        return items.join(candidates, "item_id", "left_semi").where(hit)


def allowed_items(menu_items: DataFrame, blocked=BLOCKED_WORDS) -> DataFrame:
    """Latest versions of items whose name mentions none of the blocked words."""
    items = latest_menu(menu_items, "restaurant_id", "name", "is_available")
    return items.where(~contains_any("name", blocked))


def exclude_blocked_menu_items(menu_items: DataFrame, blocked=BLOCKED_WORDS) -> DataFrame:
    return allowed_items(menu_items, blocked).select("item_id", "restaurant_id", "name")


def first_n_menu_items(menu_items: DataFrame, n: int = 20, blocked=BLOCKED_WORDS) -> DataFrame:
    """Per restaurant, its first ``n`` allowed and available items by item id."""
    items = allowed_items(menu_items, blocked).where(F.col("is_available"))
    top = top_n_per_group(
        items, ["restaurant_id"], [F.col("item_id").asc()], n, rank_name="position", spread_by=["item_id"]
    )
    return top.select("restaurant_id", F.col("position").cast("int").alias("position"), "item_id", "name")
