"""Product catalogue pages: raw JSON responses to product records and brand prices.

Each fetched page is one row holding a JSON body. Bodies are parsed in the
JVM with a declared schema (no per-row Python), the product array is exploded
with each element's position, and fields chosen at run time are kept with a
default for missing keys. Brand averages are one grouped aggregation; a brand
holding a fifth of all products is combined on the map side like any other.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.json import field_or_default, number_or_null, parse_page, whole_or_null
from tripflow.operators.ranking import number_rows
from tripflow.operators.writers import Warehouse, write_json
from tripflow.schemas import struct
from tripflow.sources.files import scan_json
from tripflow.sources.tables import read_table

PRODUCT_RECORD = struct("doc_id bigint, position int, product_id bigint, brand string, "
                        "price double, category string")
MISSING = "N/A"


def product_maps(docs: DataFrame) -> DataFrame:
    """(doc_id, position, product) per element of each valid page's product array."""
    parsed = docs.select("doc_id", parse_page(F.col("body")).alias("page"))
    return parsed.select("doc_id", F.posexplode("page.products").alias("position", "product"))


def extract_product_records(docs: DataFrame) -> DataFrame:
    """One typed record per product: id, brand (default 'N/A'), price, category."""
    product = F.col("product")
    return product_maps(docs).select(
        "doc_id", F.col("position").cast("int").alias("position"),
        whole_or_null(product["id"]).alias("product_id"),
        field_or_default(product, "brand", MISSING).alias("brand"),
        number_or_null(product["price"]).alias("price"),
        product["category"].alias("category"))


def brand_average_price(records: DataFrame) -> DataFrame:
    """Mean price per brand rounded half away from zero, highest first, ranked."""
    means = (records.groupBy("brand")
                    .agg(F.round(F.avg(F.col("price").cast("decimal(38,9)")), 2)
                         .cast("double").alias("avg_price")))
    order = [F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last()]
    return number_rows(means, order).withColumn("rank", F.col("rank").cast("int"))


def extract_product_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_product_records(read_table(spark, data_dir, "product_docs"))


def brand_average_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the projected product records, then rank brands by mean price."""
    wh = Warehouse.for_run(spark, "brand_prices")
    folder = wh.path("products")
    write_json(extract_product_records(read_table(spark, data_dir, "product_docs")), folder)
    return brand_average_price(scan_json(spark, folder, PRODUCT_RECORD))


def write_json_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product records as JSON Lines and read them back with the declared schema."""
    wh = Warehouse.for_run(spark, "json_records")
    folder = wh.path("products")
    write_json(extract_product_records(read_table(spark, data_dir, "product_docs")), folder)
    return scan_json(spark, folder, PRODUCT_RECORD)


# Product records, as DuckDB SQL.
PRODUCT_RECORDS_SQL = """
WITH pages AS (
  SELECT doc_id, TRY_CAST(body AS JSON) AS page FROM product_docs
), items AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS position, json_extract(page, '$.products[' || (i - 1) || ']') AS p
  FROM pages, generate_series(1, CAST(json_array_length(page, '$.products') AS BIGINT)) AS s(i)
  WHERE page IS NOT NULL
)
SELECT doc_id, position,
       TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) AS product_id,
       CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand') ELSE 'N/A' END
         AS brand,
       TRY_CAST(json_extract_string(p, '$.price') AS DOUBLE) AS price,
       json_extract_string(p, '$.category') AS category
FROM items
"""

BRAND_AVERAGE_PRICE_SQL = f"""
SELECT brand, avg_price,
       CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, brand NULLS LAST) AS INTEGER)
         AS rank
FROM (SELECT brand,
             CAST(sign(SUM(CAST(ROUND(price * 100) AS HUGEINT)))
                  * ((2 * abs(SUM(CAST(ROUND(price * 100) AS HUGEINT))) + COUNT(price))
                     // NULLIF(2 * COUNT(price), 0)) AS DOUBLE) / 100 AS avg_price
      FROM ({PRODUCT_RECORDS_SQL}) GROUP BY brand)
"""
