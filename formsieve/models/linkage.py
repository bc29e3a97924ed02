"""Record linkage for submissions that describe the same visit but differ in hospital, unit or date.

A match rule links submissions within a site that are equal on a set of features, such as the observer, the day
the form was opened and all answers. Each rule's trust score is learned without labels: most keys are entered
correctly, so submissions matched by a reliable rule share their visit key far more often than a random pair from
the same site. Trust is estimated per site, because features that are unique in a small clinic can match by
coincidence in a shared account.

Matching groups by the features, so candidate pairs are never generated and none need to be pruned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.checklist import (
    ANSWER_COLUMNS,
    CHECKLIST,
    ROOM_ANSWER_COLUMNS,
    VISIT_KEY,
)
from formsieve.functions.columns import col
from formsieve.functions.hashing import fingerprint
from formsieve.operators.components import with_component
from formsieve.operators.groups import with_group_aggregates
from formsieve.operators.joins import inner_join, left_join
from formsieve.operators.reshape import unpivot_array
from formsieve.operators.rooms import stack_rooms
from formsieve.operators.submissions import label_submissions
from formsieve.sources.scratch import checkpoint, stash
from formsieve.sources.tables import Bundle, read_sheets
from formsieve.spec import ROOM_NUMBER, SHEET, VISIT_DAY

MATCH_RULES = [
    ("opened",),
    ("observer", "day", "clock"),
    ("observer", "day", "answers"),
    ("observer", "day", "rooms"),
    ("observer", "answers", "rooms"),
    ("day", "answers", "rooms"),
    ("clock", "answers"),
]

# Minimum chance-corrected key agreement (1 is perfect) for a rule to link submissions in a site.
MIN_TRUST = 0.7

# Prior strength, in matches, for smoothing a rule's per-site trust toward its trust across all sites.
_PRIOR_MATCHES = 50

_ENTERED_KEY = ["hospital", "unit", VISIT_DAY]
_MATCH_KEY = ["site_id", "rule", "signature"]


def link_miskeyed_submissions(
    spark: SparkSession, data_dir: str, min_trust: float = MIN_TRUST
) -> DataFrame:
    """Return the submissions of each visit filed under multiple keys, along with the visit's most likely key.

    ``visit_id`` is the visit's smallest submission index. ``rule`` and ``confidence`` describe the submission's
    strongest link. ``is_miskeyed`` flags submissions whose entered key differs from the suggested one.
    """
    features = stash(build_linkage_features(read_sheets(spark, data_dir, CHECKLIST)))
    matches = checkpoint(find_matches(features))
    trusted_rules = estimate_rule_trust(matches, features).filter(
        col("trust") >= min_trust
    )
    links = checkpoint(inner_join(matches, trusted_rules, ["site_id", "rule"]))

    best_links = links.groupBy("_index").agg(
        F.max(F.struct("trust", "rule")).alias("link")
    )
    edges = links.selectExpr("_index AS high", "first AS low").filter("high != low")
    members = checkpoint(
        with_component(
            inner_join(features, best_links, ["_index"]), "_index", [edges], "visit_id"
        )
    )
    key_mismatch = " OR ".join(
        f"NOT {name} <=> suggested.{name}" for name in _ENTERED_KEY
    )
    return inner_join(members, _suggest_keys(members), ["visit_id"]).selectExpr(
        "_index",
        "visit_id",
        *VISIT_KEY,
        *(f"suggested.{name} AS suggested_{name}" for name in _ENTERED_KEY),
        f"{key_mismatch} AS is_miskeyed",
        "link.rule",
        "link.trust AS confidence",
    )


def build_linkage_features(tables: Bundle) -> DataFrame:
    """Return each submission's entered key, its match features and the ward recorded on its room rows."""
    # Summing row hashes gives an order-independent fingerprint of a submission's rooms without collecting them.
    room_hash = fingerprint([SHEET, ROOM_NUMBER, *ROOM_ANSWER_COLUMNS]).cast(
        "decimal(20,0)"
    )
    ward_exprs = (
        f"IF(min({name}) = max({name}), min({name}), NULL) AS rooms_{name}"
        for name in CHECKLIST.label_names
    )
    rooms = (
        stack_rooms(tables, CHECKLIST)
        .groupBy("_parent_index")
        .agg(F.sum(room_hash).alias("rooms"), *map(F.expr, ward_exprs))
    )
    submissions = label_submissions(tables[CHECKLIST.sheet], CHECKLIST).select(
        "_index",
        *VISIT_KEY,
        col("observer_id").alias("observer"),
        col("form_start").alias("opened"),
        col("form_start").cast("date").alias("day"),
        (col("visit_time") - col(VISIT_DAY).cast("timestamp_ntz")).alias("clock"),
        fingerprint(ANSWER_COLUMNS).alias("answers"),
    )
    return left_join(submissions, rooms, {"_index": "_parent_index"})


def find_matches(features: DataFrame) -> DataFrame:
    """Return one row per submission and rule with a match. ``first`` is the smallest index in the match group."""
    signature_exprs = (
        F.expr(
            f"IF({' OR '.join(f'{name} IS NULL' for name in rule)}, NULL, xxhash64({', '.join(rule)}))"
        )
        for rule in MATCH_RULES
    )
    rule_names = [" + ".join(rule) for rule in MATCH_RULES]
    signatures = unpivot_array(
        features,
        ["_index", *VISIT_KEY],
        F.array(*signature_exprs),
        rule_names,
        "rule",
        "signature",
    )
    match_aggs = {"size": F.count("*"), "first": F.min("_index")}
    return with_group_aggregates(
        signatures.dropna(subset="signature"), _MATCH_KEY, match_aggs, row_id=["_index"]
    ).filter("size > 1")


def estimate_rule_trust(matches: DataFrame, features: DataFrame) -> DataFrame:
    """Estimate ``trust`` per site and rule as agreement on the visit key, corrected for chance as in Cohen's kappa.

    Match groups are weighted equally regardless of size, so one repeatedly resubmitted form cannot inflate the score.
    """
    chance = _key_agreement(features, ["site_id"]).withColumnRenamed(
        "agreement", "chance"
    )
    site_stats = checkpoint(
        inner_join(_key_agreement(matches, _MATCH_KEY), chance, ["site_id"])
        .groupBy("site_id", "rule")
        .agg(
            F.expr("zeroifnull(sum(agreement - chance)) AS gained"),
            F.expr("sum(IF(agreement IS NULL, 0, 1 - chance)) AS possible"),
        )
    )
    global_trust = site_stats.groupBy("rule").agg(
        F.expr("sum(gained) / (sum(possible) + 1) AS overall")
    )
    trust_expr = f"round((gained + {_PRIOR_MATCHES} * overall) / (possible + {_PRIOR_MATCHES}), 6) AS trust"
    # Safe to broadcast: there is only one row per rule.
    return site_stats.join(F.broadcast(global_trust), "rule").selectExpr(
        "site_id", "rule", trust_expr
    )


def _key_agreement(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the per-group probability that two rows with complete keys share a key; null if fewer than two exist."""
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _ENTERED_KEY))
    key_counts = df.groupBy(*group_cols, *_ENTERED_KEY).agg(
        F.count_if(is_complete).cast("double").alias("n")
    )
    return key_counts.groupBy(*group_cols).agg(
        F.expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1)) AS agreement")
    )


def _suggest_keys(members: DataFrame) -> DataFrame:
    """For visits with multiple keys, select the key that best matches the rooms' ward and the form's start date.

    Ties are broken by key completeness, then frequency, then earliest submission.
    """
    fit_conditions = [
        "hospital = rooms_hospital",
        "unit = rooms_unit",
        f"{VISIT_DAY} = day",
    ]
    candidates = members.groupBy("visit_id", *_ENTERED_KEY).agg(
        F.max(
            F.expr(" + ".join(f"IF({condition}, 1, 0)" for condition in fit_conditions))
        ).alias("fit"),
        F.count("*").alias("copies"),
        F.min("_index").alias("first"),
    )
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in _ENTERED_KEY))
    best_key = F.min_by(
        F.struct(*_ENTERED_KEY),
        F.struct(-col("fit"), null_count, -col("copies"), "first"),
    )
    visits = candidates.groupBy("visit_id").agg(
        F.count("*").alias("keys"), best_key.alias("suggested")
    )
    return visits.filter("keys > 1").drop("keys")
