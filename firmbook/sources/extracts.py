"""Read raw extracts from ``<folder>/<name>.parquet`` with explicit schemas."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from firmbook.sources import files
from firmbook.tables import ESTABLISHMENTS, MAIN_TABLES

RAW_CODE_LISTS = "dominios"
DUMP_LINES = "arquivos"
DELIVERIES = "atualizacoes"
REQUESTS = "requisicoes"
SAVED_SEARCHES = "buscas"

# Default snapshot date of the extracts; callers can override it.
SNAPSHOT_DAY = datetime.date(2024, 12, 31)

SEARCH_PARAMETERS = (
    "q",
    "cnpj",
    "cnpj_basico",
    "uf",
    "municipio",
    "cnae_fiscal",
    "situacao_cadastral",
    "matriz_filial",
    "cnae_secundario",
    "porte",
    "natureza_juridica",
    "opcao_simples",
    "opcao_mei",
    "capital_social_min",
    "capital_social_max",
    "qtd_socios_min",
    "qtd_socios_max",
    "cnae_sec",
)

SCHEMAS = {
    **{table.name: table.raw_schema for table in MAIN_TABLES},
    RAW_CODE_LISTS: "tabela string, codigo string, descricao string",
    DUMP_LINES: "caminho string, linha bigint, conteudo binary",
    DELIVERIES: (
        "entrega_id bigint, referencia date, recebido_em timestamp_ntz, "
        + ESTABLISHMENTS.raw_schema
    ),
    REQUESTS: (
        "requisicao_id bigint, momento timestamp_ntz, cliente_id bigint, rota string, chave string"
    ),
    SAVED_SEARCHES: (
        "busca_id bigint, rota string, "
        + "".join(f"{name} string, " for name in SEARCH_PARAMETERS)
        + "page int, page_size int"
    ),
}

# Below this row count, cleaning in a single task is faster than shuffling.
_MIN_ROWS_TO_REPARTITION = 20_000

# Approximate upper bound on the row group size that Parquet writers produce.
_MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024


def extract_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw extract from a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.escape_glob(extract_path(folder, name))
    )


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw extract as a stream that picks up Parquet files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(extract_path(files.escape_glob(str(folder)), f"{{{name}}}"))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an extract with so few row groups that most cores would be idle during cleaning.

    Large inputs already get enough partitions from the scan and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_group_sizes = files.row_group_sizes(
        df, max_bytes=parallelism * _MAX_ROW_GROUP_BYTES
    )
    if (
        row_group_sizes
        and 2 * len(row_group_sizes) < parallelism
        and sum(row_group_sizes) >= _MIN_ROWS_TO_REPARTITION
    ):
        return df.repartition(parallelism, *df.columns[:3])
    return df
