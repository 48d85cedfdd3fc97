"""Catalog queries: filters, search, pricing, listings, rankings and per-product galleries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.images import category_image, read_url, write_url
from shopworks.functions.joins import small_side
from shopworks.functions.pricing import discount_pct, dong_text, final_price, has_discount, money_text
from shopworks.functions.text import contains_pattern, name_key
from shopworks.operators.sequence import narrowed, ordered_position

CATALOG_PAGE_SIZE = 12
GENDER_PAGE_SIZE = 100


def _given(value) -> bool:
    return value is not None and value != ""


def search_predicate(q: str) -> Column:
    """Name or description contains ``q`` ignoring case, with '%' and '_' as wildcards."""
    return contains_pattern(F.col("name"), q) | contains_pattern(F.col("description"), q)


def catalog_predicate(category_id=None, gender=None, search=None) -> Column:
    """The optional catalog filters, combined with AND; an absent or empty filter keeps everything."""
    cond = F.lit(True)
    if _given(category_id):
        cond = cond & F.coalesce(F.col("category_id") == F.lit(int(category_id)), F.lit(False))
    if _given(gender):
        cond = cond & F.coalesce(F.lower(F.col("gender")) == F.lower(F.lit(gender)), F.lit(False))
    if _given(search):
        cond = cond & search_predicate(search)
    return cond


def page_size(gender=None, size: int | None = None) -> int:
    if size is not None:
        return size
    return GENDER_PAGE_SIZE if _given(gender) else CATALOG_PAGE_SIZE


def search_products(products: DataFrame, q: str = "cotton") -> DataFrame:
    return products.where(search_predicate(q or "")).select("id", "name")


def filter_products(products: DataFrame, category_id=5, gender="women", search=None) -> DataFrame:
    return products.where(catalog_predicate(category_id, gender, search)).select(
        "id", "name", "price", "discount_price", "category_id", "gender"
    )


def product_pricing(products: DataFrame) -> DataFrame:
    return products.select(
        "id", "price", "discount_price", final_price().alias("final_price"), has_discount().alias("has_discount"),
        discount_pct().alias("discount_pct"),
    )


def normalize_image_urls(products: DataFrame) -> DataFrame:
    img = F.col("image_url")
    return products.select("id", "image_url", read_url(img).alias("read_url"), write_url(img).alias("write_url"))


def featured_products(products: DataFrame, k: int = 4) -> DataFrame:
    top = products.where(F.col("is_featured")).orderBy("id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("id")).cast("int").alias("position"), "id", "name",
        final_price().alias("final_price"),
    )


def _category_names(categories: DataFrame) -> DataFrame:
    return small_side(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")))


def product_listing(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Display rows: upper-case name, category or 'Uncategorized', default gender and description,
    the list price with two decimals and the final price in whole dong."""
    joined = products.join(_category_names(categories), "category_id", "left")
    return joined.select(
        "id",
        F.upper("name").alias("display_name"),
        F.coalesce("category_name", F.lit("Uncategorized")).alias("category_name"),
        F.coalesce("gender", F.lit("unisex")).alias("gender"),
        F.coalesce("description", F.lit("")).alias("description"),
        money_text(F.col("price")).alias("price_text"),
        dong_text(final_price()).alias("final_text"),
    )


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean of non-null ratings (exact, 0 if none) and the number of review rows per product."""
    per_product = reviews.groupBy("product_id").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"), F.count(F.lit(1)).alias("review_count")
    )
    out = products.select(F.col("id").alias("product_id")).join(per_product, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce(F.try_divide(F.col("_sum").cast("double"), F.col("_rated").cast("double")), F.lit(0.0)).alias(
            "avg_rating"
        ),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
    )


def rating_stars(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full, half and empty stars; the half star is judged on the exact (decimal) mean."""
    per_product = reviews.where(F.col("rating").isNotNull()).groupBy("product_id").agg(
        F.sum("rating").cast("bigint").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    out = products.select(F.col("id").alias("product_id")).join(per_product, "product_id", "left")
    # full = floor(sum / n); frac = (sum mod n) / n, compared in integers: 0.4 <= frac < 0.9.
    s, n = F.coalesce("_sum", F.lit(0)), F.coalesce("_n", F.lit(0))
    full = F.when(n > 0, F.floor(s / n)).otherwise(F.lit(0)).cast("int")
    rem = F.when(n > 0, s - full * n).otherwise(F.lit(0))
    half = F.when((rem * 10 >= n * 4) & (rem * 10 < n * 9) & (n > 0), F.lit(1)).otherwise(F.lit(0))
    return out.select(
        "product_id",
        F.when(n > 0, s.cast("double") / n.cast("double")).otherwise(F.lit(0.0)).alias("avg_rating"),
        full.alias("full_stars"),
        half.cast("int").alias("half_star"),
        (F.lit(5) - full - half).cast("int").alias("empty_stars"),
    )


def resolve_cart_products(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    keys = cart_log.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    found = products.select(F.col("id").alias("product_id"), "name", "price", "stock", F.lit(True).alias("found"))
    return keys.join(found, "product_id", "left").select(
        "product_id", F.coalesce("found", F.lit(False)).alias("found"), "name", "price", "stock"
    )


#: The sorts that the catalog offers.
SORTS = ("price_asc", "price_desc", "name_asc", "name_desc", "newest")


def _sort_key(sort: str) -> tuple[Column, bool]:
    """What the catalog is sorted by, and whether it descends; ids break ties."""
    if sort in ("price_asc", "price_desc"):
        return F.col("price"), sort == "price_desc"
    if sort == "newest":
        return F.col("created_at"), True
    return name_key(F.col("name")), sort == "name_desc"


#: Rows that the sort for one page may skip. Deeper pages are first narrowed to their part of the catalog.
MAX_SKIPPED = 10_000


def catalog_page(
    products: DataFrame, category_id=None, gender=None, search=None, sort: str = "price_asc", page: int = 2,
    size: int | None = None,
) -> DataFrame:
    """One page of the filtered, sorted catalog.

    The sort keeps the page and at most ``MAX_SKIPPED`` rows before it, however deep the page lies.
    """
    size = page_size(gender, size)
    start = max(page - 1, 0) * size
    key, descending = _sort_key(sort)
    order = [key.desc() if descending else key.asc(), F.asc("id")]
    matching = products.where(catalog_predicate(category_id, gender, search)).select(
        "id", "name", "price", "created_at", final_price().alias("final_price")
    )
    part, skipped = narrowed(matching, key, descending, start, size, MAX_SKIPPED)
    rows = part.orderBy(*order).offset(skipped).limit(size) if skipped else part.orderBy(*order).limit(size)
    return rows.select(
        (F.lit(start) + F.row_number().over(Window.orderBy(*order))).cast("bigint").alias("position"),
        "id", "name", "price", "final_price",
    )


def catalog_page_count(products: DataFrame, category_id=None, gender=None, search=None, size: int | None = None):
    size = page_size(gender, size)
    total = products.where(catalog_predicate(category_id, gender, search)).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("pages"))


def new_arrivals(products: DataFrame, k: int = 8) -> DataFrame:
    order = [F.desc("created_at"), F.asc("id")]
    top = products.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "id", "name", "price",
        final_price().alias("final_price"), discount_pct().alias("discount_pct"),
    )


def product_details(products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = products.join(_category_names(categories), "category_id", "left")
    return joined.select(
        "id", "name", "category_name", "price", final_price().alias("final_price"),
        has_discount().alias("has_discount"), discount_pct().alias("discount_pct"),
        read_url(F.col("image_url")).alias("image_url"), "stock",
    )


def products_by_category(
    products: DataFrame, categories: DataFrame, name: str = "Accessories", search=None, sort: str = "price-low"
) -> DataFrame:
    """Products of every category whose name equals ``name`` ignoring case, fully listed with positions."""
    wanted = categories.where(F.lower(F.col("name")) == F.lower(F.lit(name))).select(F.col("id").alias("category_id"))
    rows = products.join(small_side(wanted), "category_id", "left_semi")
    if _given(search):
        rows = rows.where(search_predicate(search))
    rows = rows.select("id", "name", "category_id", "price", final_price().alias("final_price"), "created_at")
    if sort == "price-low":
        order = [F.asc("price"), F.asc("id")]
    elif sort == "price-high":
        order = [F.desc("price"), F.asc("id")]
    else:
        order = [F.desc("created_at"), F.asc("id")]
    ranked = ordered_position(rows, order)
    return ranked.select(
        F.col("position").cast("bigint"), "id", "name", "category_id", "price", "final_price"
    ).orderBy("position")


def related_products(products: DataFrame, k: int = 4) -> DataFrame:
    """Up to ``k`` other products of the same category per product, in name order.

    Only the first ``k + 1`` products of each category can be related to anyone (dropping the product
    itself leaves ``k``), so the per-category ranking is a top-(k + 1), which Spark limits map-side, and
    the pairs come from joining every product to that short list. No self-join of whole categories.
    """
    order = [name_key(F.col("name")), F.col("id")]
    by_name = Window.partitionBy("category_id").orderBy(*order)
    heads = (
        products.where(F.col("category_id").isNotNull())
        .select("id", "category_id", "name")
        .withColumn("_r", F.row_number().over(by_name))
        .where(F.col("_r") <= k + 1)
        .select("category_id", F.col("id").alias("related_id"), F.col("_r"))
    )
    pairs = products.where(F.col("category_id").isNotNull()).select(F.col("id").alias("product_id"), "category_id")
    linked = pairs.join(heads, "category_id").where(F.col("related_id") != F.col("product_id"))
    pos = F.row_number().over(Window.partitionBy("product_id").orderBy("_r"))
    return linked.withColumn("position", pos.cast("int")).where(F.col("position") <= k).select(
        "product_id", "position", "related_id"
    )


def catalog_by_category(products: DataFrame, categories: DataFrame, n: int = 8) -> DataFrame:
    """Per category name: all its products counted, and the ids of the first ``n`` by name."""
    named = products.join(
        small_side(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))),
        "category_id",
    ).select("id", "name", "category_name")
    counts = named.groupBy("category_name").agg(F.count(F.lit(1)).alias("product_count"))
    order = [name_key(F.col("name")), F.col("id")]
    first = named.withColumn("_r", F.row_number().over(Window.partitionBy("category_name").orderBy(*order))).where(
        F.col("_r") <= n
    )
    heads = first.groupBy("category_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "id"))), lambda x: x["id"]).alias("product_ids")
    )
    return counts.join(heads, "category_name").select("category_name", "product_count", "product_ids")


def category_list(categories: DataFrame) -> DataFrame:
    return categories.select(
        "id", "name", "description", category_image(F.col("name")).alias("image_url")
    ).orderBy("name", "id")


def product_galleries(product_images: DataFrame) -> DataFrame:
    primary_first = F.when(F.coalesce(F.col("is_primary"), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("product_id").orderBy(primary_first, F.col("created_at"), F.col("id"))
    return product_images.select(
        "product_id", F.row_number().over(w).cast("int").alias("position"), F.col("id").alias("image_id"),
        "image_path", "is_primary",
    )


def product_faqs_ranked(product_faqs: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy(F.desc("id"))
    return product_faqs.select(
        "product_id", F.row_number().over(w).cast("int").alias("position"), F.col("id").alias("faq_id"),
        "question", "answer",
    )


def latest_feedback(testimonials: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` newest site testimonials, the higher id first among equal times: name, rating and text."""
    newest = testimonials.orderBy(F.desc("created_at"), F.desc("id")).limit(k)
    return newest.select("id", "name", "rating", "content", "created_at")


def inventory_stats(products: DataFrame) -> DataFrame:
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("stock") > 0).alias("in_stock"),
        F.count_if(F.col("stock") == 0).alias("out_of_stock"),
        F.countDistinct("category_id").alias("categories"),
    )


def build_catalog_pages(products: DataFrame, size: int = 12) -> DataFrame:
    """Every page of the whole catalog ('all') and of each category, in all five sorts, with ``size`` products a page.

    All listings are ranked in one total order, so that a large one spreads over many tasks. A product's place in its
    listing is its rank less the places of the listings and sorts before it, which are known from the listings' sizes.
    """
    named = products.select("id", "price", "created_at", name_key(F.col("name")).alias("name"), F.col("category_id").cast("string").alias("category"))
    listed = named.withColumn("listing", F.explode(F.array_compact(F.array(F.lit("all"), "category"))))
    sizes = listed.groupBy("listing").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("listing").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)) * len(SORTS))
    # The columns to order by are filled for their own sorts only; a descending sort has nulls last.
    rows = listed.withColumn("nth", F.explode(F.sequence(F.lit(0), F.lit(len(SORTS) - 1)))).withColumn("sort", F.array(*map(F.lit, SORTS))[F.col("nth")])
    sort = F.col("sort")
    keyed = rows.select(
        "listing", "nth", "sort", F.col("id").alias("product_id"),
        F.when(sort == "price_asc", F.col("price")).alias("up"), F.when(sort == "price_desc", F.col("price")).alias("down"),
        F.when(sort == "name_asc", F.col("name")).alias("a_to_z"), F.when(sort == "name_desc", F.col("name")).alias("z_to_a"),
        F.when(sort == "newest", F.col("created_at")).alias("new"),
    )
    order = [F.asc("listing"), F.asc("nth"), F.asc("up"), F.desc("down"), F.asc("a_to_z"), F.desc("z_to_a"), F.desc("new"), F.asc("product_id")]
    placed = ordered_position(keyed, order, "rank").join(small_side(starts), "listing")
    position = (F.col("rank") - F.col("start") - F.col("nth") * F.col("size")).cast("bigint")
    return placed.select("listing", "sort", position.alias("position"), F.ceil(position / size).cast("bigint").alias("page"), "product_id")
