"""Field names, table schemas and the Brazilian state table.

The sale documents arrive with Portuguese keys; inside the engine every column
has an English snake_case name.  Data values such as region names stay as the
feed and its reports spell them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# JSON key of each of the twelve known sale fields, by our column name.
SALE_FIELDS: dict[str, str] = {
    "product": "Produto",
    "category": "Categoria do Produto",
    "price": "Preço",
    "freight": "Frete",
    "purchase_date": "Data da Compra",
    "seller": "Vendedor",
    "state": "Local da compra",
    "rating": "Avaliação da compra",
    "payment_type": "Tipo de pagamento",
    "installments": "Quantidade de parcelas",
    "lat": "lat",
    "lon": "lon",
}

TEXT_FIELDS = ["product", "category", "seller", "state", "payment_type"]
NUMERIC_FIELDS = ["price", "freight", "rating", "installments", "lat", "lon"]

# Default sale key: duplicates share the cleaned product, purchase date and seller.
SALE_KEY = ["product", "purchase_date", "seller"]

# The 27 Brazilian states: code, region, and the latitude and longitude of the
# point used as the state's centre when a sale's own coordinates are unusable.
STATES: list[tuple[str, str, float, float]] = [
    ("AC", "Norte", -8.77, -70.55),
    ("AM", "Norte", -3.07, -61.66),
    ("AP", "Norte", 1.41, -51.77),
    ("PA", "Norte", -5.53, -52.29),
    ("RO", "Norte", -11.22, -62.80),
    ("RR", "Norte", 1.99, -61.33),
    ("TO", "Norte", -10.25, -48.25),
    ("AL", "Nordeste", -9.71, -35.73),
    ("BA", "Nordeste", -12.96, -38.51),
    ("CE", "Nordeste", -3.71, -38.54),
    ("MA", "Nordeste", -2.55, -44.30),
    ("PB", "Nordeste", -7.06, -35.55),
    ("PE", "Nordeste", -8.28, -35.07),
    ("PI", "Nordeste", -8.28, -43.68),
    ("RN", "Nordeste", -5.22, -36.52),
    ("SE", "Nordeste", -10.90, -37.07),
    ("DF", "Centro-Oeste", -15.83, -47.86),
    ("GO", "Centro-Oeste", -16.64, -49.31),
    ("MS", "Centro-Oeste", -20.51, -54.54),
    ("MT", "Centro-Oeste", -12.64, -55.42),
    ("ES", "Sudeste", -19.19, -40.34),
    ("MG", "Sudeste", -18.10, -44.38),
    ("RJ", "Sudeste", -22.84, -43.15),
    ("SP", "Sudeste", -23.55, -46.64),
    ("PR", "Sul", -24.89, -51.55),
    ("RS", "Sul", -30.01, -51.22),
    ("SC", "Sul", -27.33, -49.44),
]

# Region given to a sale whose state is not one of the 27 codes.
OTHER_REGION = "Outros"

# Brazil's bounding box in degrees, ends included: (lat_min, lat_max, lon_min, lon_max).
BRAZIL_BOX = (-33.0, 5.0, -74.0, -32.0)

# Origin of the distance column: São Paulo (lat, lon), and the earth radius in km.
SAO_PAULO = (-23.55, -46.64)
EARTH_RADIUS_KM = 6371.0

# Labels of the three equal-width revenue tiers, lowest first.
TIER_LABELS = ("Baixa", "Média", "Alta")

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("data", T.StringType(), False),
        T.StructField("ingestion_time", T.TimestampNTZType(), False),
        T.StructField("partition_date", T.DateType(), False),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampNTZType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

# Silver column order without geography, then the three geography columns.
SILVER_BASIC_COLUMNS = [
    "product",
    "category",
    "price",
    "freight",
    "purchase_date",
    "seller",
    "state",
    "rating",
    "payment_type",
    "installments",
    "lat",
    "lon",
    "bronze_id",
    "processed_at",
]
SILVER_GEO_COLUMNS = SILVER_BASIC_COLUMNS + ["coords_approximate", "region", "distance_km"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight", T.DoubleType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("seller", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("installments", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("bronze_id", T.LongType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("coords_approximate", T.BooleanType()),
        T.StructField("region", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)
