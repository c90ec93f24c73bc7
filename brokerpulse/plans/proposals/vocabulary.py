"""Constants and code lookups for the document snapshots."""

from pyspark.sql import DataFrame

from brokerpulse.functions.text import normalize_label
from brokerpulse.sources.codes import entries

# Normalized names in the parameter list: proposal, quote and rejection.
PROPOSAL_DOCUMENT = "PROPUESTA"
QUOTE_DOCUMENT = "COTIZACION"
REJECTION = "RECHAZADA"

# Normalized names in the quote-state list that indicate a pending decision.
OPEN_STATES = ("COM RESTRICAO", "EM ANALISE")

# Status labels used in reports.
ISSUED = "EMITIDA"
PENDING = "PENDENTE"
REFUSED = "RECUSADA"
OTHER = "OUTRA"
NEW = "NOVA"


def get_parameter_codes(codes: DataFrame, code_name: str, key_col: str) -> DataFrame:
    """Return all parameter codes whose normalized name is ``code_name``, as column ``key_col``."""
    return entries(
        codes.filter(normalize_label("code_name") == code_name), "parameter", key_col
    )


def get_state_names(codes: DataFrame) -> DataFrame:
    """Return the normalized, nullable ``status`` for each known ``state_key``."""
    return entries(
        codes, "quote_state", "state_key", normalize_label("code_name").alias("status")
    )
