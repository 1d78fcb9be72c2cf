"""Detection of keys leaked in logged SQL statements. Keys are compared only by digest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.cipher import BASE64_ALPHABET, fingerprint
from sealframe.keys.secrets import UNWRAPPED_COLUMN, unwrap_with_any
from sealframe.operators.joins import lookup_join
from sealframe.sources.scratch import materialize, materialize_and_measure

_KEY_CHAR_PATTERN = f"[{BASE64_ALPHABET}]"
_NON_KEY_CHAR_PATTERN = f"[^{BASE64_ALPHABET}]"


def find_leaks(
    query_log: DataFrame, puts: DataFrame, vault: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Scan a query log for all current and historical KEKs and data keys.

    Return two DataFrames: the `hits` for each matching `log_id`, and the leaked keys, each with its
    `fingerprint` and either its `vault_id` or a `secret_scope` it has belonged to.
    """
    known_keys, min_key_length = materialize_and_measure(
        _get_key_fingerprints(puts, vault), F.min("length")
    )
    hits = materialize(_find_key_matches(query_log, known_keys, min_key_length or 1))
    leaked_fingerprints = hits.selectExpr(
        "explode(hits.fingerprint) AS fingerprint"
    ).distinct()
    return hits, lookup_join(
        known_keys.drop("length"), leaked_fingerprints, "fingerprint", "semi"
    )


def redact_statement() -> Column:
    """Return `sql_text` with any keys listed in `hits` redacted."""
    tokens_expr = f"regexp_extract_all(sql_text, '({_KEY_CHAR_PATTERN}++|{_NON_KEY_CHAR_PATTERN}++)')"
    redact_token_expr = (
        "if(array_contains(hits.fingerprint, sha2(piece, 256)), '[REDACTED]', piece)"
    )
    redacted_expr = (
        f"array_join(transform({tokens_expr}, piece -> {redact_token_expr}), '')"
    )
    return F.expr(f"if(hits IS NULL, sql_text, {redacted_expr})")


def _get_key_fingerprints(puts: DataFrame, vault: DataFrame) -> DataFrame:
    """Return the `fingerprint` and `length` of every known key, with its `vault_id` or scope."""
    keks = vault.selectExpr("id AS vault_id", f"binary(key) AS {UNWRAPPED_COLUMN}")
    deks = unwrap_with_any(puts.where("secret_key = 'dek'"), vault)
    return (
        keks.unionByName(
            deks.select("secret_scope", UNWRAPPED_COLUMN).dropna(),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "fingerprint": fingerprint(UNWRAPPED_COLUMN),
                "length": F.length(UNWRAPPED_COLUMN),
            }
        )
        .drop(UNWRAPPED_COLUMN)
    )


def _find_key_matches(
    query_log: DataFrame, known_keys: DataFrame, min_key_length: int
) -> DataFrame:
    """Return the `hits` per `log_id`: maximal runs of base64 characters that match a known key."""
    keys = known_keys.groupBy("fingerprint").agg(
        F.expr("count(vault_id) > 0 AS is_kek")
    )
    candidates = F.regexp_extract_all(
        "sql_text", F.lit(f"({_KEY_CHAR_PATTERN}{{{min_key_length},}}+)")
    )
    tokens = (
        query_log.where("sql_text IS NOT NULL")
        .select("log_id", F.posexplode(candidates).alias("place", "token"))
        .select("log_id", "place", fingerprint("token").alias("fingerprint"))
    )
    # The collected set is bounded by the statement's length, and duplicate log rows don't grow it.
    return (
        lookup_join(tokens, keys, "fingerprint", "inner")
        .groupBy("log_id")
        .agg(F.collect_set(F.struct("place", "fingerprint", "is_kek")).alias("hits"))
    )
