"""The indicator-report preset: labels, column names, types and report layout.

Every operator takes column names and value lists as arguments; this module
holds the values used for the monthly telecom customer-service indicator
reports, so that the operators themselves stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Header names of the two identifying columns in delivered files, and the
# internal names they are renamed to.
GROUP_HEADER = "GRUPO ECONÔMICO"
LABEL_HEADER = "VARIÁVEL"
HEADER_RENAMES = {"GRUPO ECONÔMICO": "Grupo Econômico", "VARIÁVEL": "Variavel"}

# The twelve metric labels as they appear in the files (exact case and
# accents) and the fact-table column each one is stored in, in output order.
METRIC_LABELS = [
    ("Indicador de Desempenho no Atendimento (IDA)", "indicador_desempenho_atendimento"),
    ("Índice de Reclamações", "indice_reclamacoes"),
    ("Quantidade de acessos em serviço", "quantidade_acessos_servico"),
    ("Quantidade de reabertas", "quantidade_reabertas"),
    ("Quantidade de reclamações", "quantidade_reclamacoes"),
    ("Quantidade de reclamações no Período", "quantidade_reclamacoes_periodo"),
    ("Quantidade de Respondidas", "quantidade_respondidas"),
    ("Quantidade de Sol. Respondidas em até 5 dias", "quantidade_sol_respondidas_5_dias"),
    ("Quantidade de Sol. Respondidas no Período", "quantidade_sol_respondidas_periodo"),
    ("Taxa de Reabertas", "taxa_reabertas"),
    ("Taxa de Respondidas em 5 dias Úteis", "taxa_respondidas_5_dias_uteis"),
    ("Taxa de Respondidas no Período", "taxa_respondidas_periodo"),
]
METRICS = [column for _, column in METRIC_LABELS]

# Fixed-point type of each stored metric: indices and rates keep four
# decimals, counts are whole numbers.
RATE_TYPE = T.DecimalType(10, 4)
COUNT_TYPE = T.DecimalType(15, 0)
METRIC_TYPES = {m: (COUNT_TYPE if m.startswith("quantidade_") else RATE_TYPE) for m in METRICS}

# The metric that decides whether a tidy row is kept.
HEADLINE_METRIC = "indicador_desempenho_atendimento"

# The measure the variation report follows by default.
REPORT_MEASURE = "taxa_respondidas_5_dias_uteis"

# Groups that get their own column in the variation report, in column order.
REPORT_GROUPS = ["ALGAR", "CLARO", "OI", "TIM", "VIVO", "NEXTEL", "SKY", "SERCOMTEL"]

# Known service codes in their processing order (1, 2, 3).
SERVICES = ["SMP", "STFC", "SCM"]

# Reader chosen by path suffix, and the 0-based row index of the header row.
FORMAT_HEADER_ROW = {"csv": 0, "ods": 8}

# Cell texts that count as missing values, as spreadsheet readers treat them.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# Maximum name lengths of the dimension tables.
GROUP_NAME_MAX = 100
SERVICE_NAME_MAX = 50

# Star-schema table names.
DIM_TIME = "dim_tempo"
DIM_SERVICE = "dim_servico"
DIM_GROUP = "dim_grupo_economico"
FACT = "fato_desempenho_atendimento"
REPORT_VIEW = "ida_taxa_variacao_pivotada"

FACT_KEYS = ["id_tempo", "id_servico", "id_grupo_economico"]
FACT_COLUMNS = ["id_fato", *FACT_KEYS, *METRICS]

FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), False) for c in ["id_fato", *FACT_KEYS]]
    + [T.StructField(m, METRIC_TYPES[m], True) for m in METRICS]
)
DIM_TIME_SCHEMA = T.StructType([
    T.StructField("id_tempo", T.LongType(), False),
    T.StructField("ano", T.IntegerType(), False),
    T.StructField("mes", T.IntegerType(), False),
    T.StructField("data_completa", T.DateType(), False),
])
DIM_SERVICE_SCHEMA = T.StructType([
    T.StructField("id_servico", T.LongType(), False),
    T.StructField("nome_servico", T.StringType(), False),
])
DIM_GROUP_SCHEMA = T.StructType([
    T.StructField("id_grupo_economico", T.LongType(), False),
    T.StructField("nome_grupo_economico", T.StringType(), False),
])

TIDY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("ano", T.IntegerType(), False),
        T.StructField("mes", T.IntegerType(), False),
        T.StructField("grupo_economico", T.StringType(), False),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in METRICS]
)


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of one report preset; the defaults are the indicator reports."""

    metric_labels: tuple = tuple(METRIC_LABELS)
    headline_metric: str = HEADLINE_METRIC
    measure: str = REPORT_MEASURE
    report_groups: tuple = tuple(REPORT_GROUPS)
    services: tuple = tuple(SERVICES)
    null_tokens: tuple = tuple(NULL_TOKENS)
    group_header: str = GROUP_HEADER
    label_header: str = LABEL_HEADER
    format_header_row: dict = field(default_factory=lambda: dict(FORMAT_HEADER_ROW))

    @property
    def metrics(self) -> list[str]:
        return [c for _, c in self.metric_labels]


DEFAULT_SPEC = ReportSpec()
