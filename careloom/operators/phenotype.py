"""Rule-based type 2 diabetes phenotyping.

Rules are evaluated against one evidence row per member. Evidence consists of flags, counts and
earliest timestamps, so it can be computed in a single aggregation and merged incrementally across
batches.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.codes import matches_codes

CASE, CONTROL, UNKNOWN = LABELS = (1, 2, 3)

EVIDENCE_SCHEMA = (
    "member_id string, has_type1_dx boolean, has_type2_dx boolean, has_related_dx boolean,"
    " has_abnormal_lab boolean, glucose_tests bigint, first_type1 timestamp_ntz,"
    " first_type2 timestamp_ntz"
)

# Code lists are embedded in the query plan, so their total size is capped.
MAX_RULE_ENTRIES = 100_000
_CODE_SETS = ("type1_dx", "type2_dx", "related_dx", "type1_drug", "type2_drug")


@dataclass(frozen=True)
class PhenotypeRules:
    """Code sets and thresholds. Drug names are lowercased before matching; others match exactly.

    A case has a type 2 diagnosis, and if they received drugs of both types, the type 2 drug came
    first. A control has a glucose test, no abnormal lab results and no related diagnosis.
    """

    type1_dx: Collection[str]
    type2_dx: Collection[str]
    related_dx: Collection[str]
    type1_drug: Collection[str]
    type2_drug: Collection[str]
    lab_thresholds: Mapping[str, float]
    related_prefixes: Collection[str] = ("250",)
    screening_term: str = "glucose"
    exclude_type1_patients: bool = False

    @classmethod
    def from_code_lists(
        cls,
        code_lists: DataFrame,
        glucose_threshold: float = 110.0,
        a1c_threshold: float = 6.0,
        **options,
    ) -> "PhenotypeRules":
        """Build rules from the lists named after each code set, ``glucose_lab`` and ``a1c_lab``."""
        is_used = F.col("list_name").isin(*_CODE_SETS, "glucose_lab", "a1c_lab")
        entries = (
            code_lists.filter(is_used)
            .select("list_name", "code")
            .take(MAX_RULE_ENTRIES + 1)
        )
        if len(entries) > MAX_RULE_ENTRIES:
            raise ValueError(
                f"The phenotype lists hold over {MAX_RULE_ENTRIES:,} entries."
            )
        codes_by_list = defaultdict(set)
        for list_name, code in entries:
            codes_by_list[list_name].add(code)
        thresholds = dict.fromkeys(codes_by_list["glucose_lab"], glucose_threshold)
        thresholds |= dict.fromkeys(codes_by_list["a1c_lab"], a1c_threshold)
        code_sets = {name: frozenset(codes_by_list[name]) for name in _CODE_SETS}
        return cls(**code_sets, lab_thresholds=thresholds, **options)

    def bears_on_diagnosis(self, code: Column) -> Column:
        """Check whether any rule references the diagnosis code."""
        codes = {*self.type1_dx, *self.type2_dx, *self.related_dx}
        return matches_codes(code, codes, self.related_prefixes)

    def bears_on_drug(self, drug_name: Column) -> Column:
        """Check whether any rule references the drug."""
        return matches_codes(F.lower(drug_name), {*self.type1_drug, *self.type2_drug})

    def threshold(self, test_name: Column) -> Column:
        """Return the value at or above which a test is abnormal, or null if none is configured."""
        threshold = F.lit(None).cast("double")
        for cutoff in sorted(set(self.lab_thresholds.values())):
            tests = [
                name for name, value in self.lab_thresholds.items() if value == cutoff
            ]
            threshold = F.when(
                matches_codes(test_name, tests), float(cutoff)
            ).otherwise(threshold)
        return threshold


def filter_abnormal_labs(labs: DataFrame, rules: PhenotypeRules) -> DataFrame:
    """Filter cleaned lab results to those at or above their test's ``threshold``."""
    labs_with_threshold = labs.withColumn(
        "threshold", rules.threshold(F.col("result_name"))
    )
    return labs_with_threshold.filter(F.col("lab_value") >= F.col("threshold"))


def build_member_evidence(records: DataFrame, rules: PhenotypeRules) -> DataFrame:
    """Aggregate clinical records into one `EVIDENCE_SCHEMA` row per member."""
    diagnosis, test, drug = (
        F.when(F.col("source") == source, F.col("item_name"))
        for source in ("diagnosis", "lab", "medication")
    )
    evidence_exprs = {
        "has_type1_dx": matches_codes(diagnosis, rules.type1_dx),
        "has_type2_dx": matches_codes(diagnosis, rules.type2_dx),
        "has_related_dx": matches_codes(
            diagnosis, rules.related_dx, rules.related_prefixes
        ),
        "has_abnormal_lab": (F.col("lab_value") >= rules.threshold(test)).eqNullSafe(
            True
        ),
        "glucose_tests": F.when(
            F.lower(test).contains(rules.screening_term), 1
        ).otherwise(0),
        "first_type1": F.when(
            matches_codes(F.lower(drug), rules.type1_drug), F.col("event_time")
        ),
        "first_type2": F.when(
            matches_codes(F.lower(drug), rules.type2_drug), F.col("event_time")
        ),
    }
    return combine_evidence(records.withColumns(evidence_exprs))


def combine_evidence(evidence: DataFrame) -> DataFrame:
    """Merge evidence rows into one row per member."""
    flags = ("has_type1_dx", "has_type2_dx", "has_related_dx", "has_abnormal_lab")
    return evidence.groupBy("member_id").agg(
        *(F.bool_or(flag).alias(flag) for flag in flags),
        F.sum("glucose_tests").alias("glucose_tests"),
        F.min("first_type1").alias("first_type1"),
        F.min("first_type2").alias("first_type2"),
    )


def _is_type2_drug_first() -> Column:
    return (F.col("first_type2") < F.col("first_type1")).eqNullSafe(True)


def _case_branch(rules: PhenotypeRules) -> Column:
    """Return the rule branch that classifies a member as a case, or null if none matches."""
    is_eligible = F.col("has_type2_dx")
    if rules.exclude_type1_patients:
        is_eligible &= ~F.col("has_type1_dx")
    branch = (
        F.when(F.col("first_type1").isNull(), "no_type1_drug")
        .when(F.col("first_type2").isNull(), "no_type2_drug")
        .when(_is_type2_drug_first(), "type2_drug_first")
    )
    return F.when(is_eligible, branch)


def _has_only_normal_labs() -> Column:
    return (F.col("glucose_tests") > 0) & ~F.col("has_abnormal_lab")


def _is_control() -> Column:
    return _has_only_normal_labs() & ~F.col("has_related_dx")


def phenotype_label(rules: PhenotypeRules) -> Column:
    """Classify an evidence row as `CASE`, `CONTROL` or `UNKNOWN`."""
    is_case = _case_branch(rules).isNotNull()
    return F.when(is_case, CASE).when(_is_control(), CONTROL).otherwise(UNKNOWN)


def first_drug_orders(evidence: DataFrame) -> DataFrame:
    """Return treated members' first order time per drug type, and whether type 2 came first."""
    treated = evidence.dropna(how="all", subset=["first_type1", "first_type2"])
    return treated.select(
        "member_id",
        "first_type1",
        "first_type2",
        _is_type2_drug_first().alias("type2_first"),
    )


def select_cases(evidence: DataFrame, rules: PhenotypeRules) -> DataFrame:
    """Return the cases, each with the rule ``branch`` that matched."""
    classified = evidence.select(
        "member_id", _case_branch(rules).alias("branch"), "has_type1_dx"
    )
    return classified.filter(F.col("branch").isNotNull())


def select_controls(evidence: DataFrame) -> DataFrame:
    """Return the controls with their glucose test counts."""
    return evidence.filter(_is_control()).select("member_id", "glucose_tests")


def labels(evidence: DataFrame, rules: PhenotypeRules) -> DataFrame:
    """Return the phenotype ``label`` for each member."""
    return evidence.select("member_id", phenotype_label(rules).alias("label"))


def compute_funnel(evidence: DataFrame, rules: PhenotypeRules) -> DataFrame:
    """Count the members remaining at each ``stage`` of the case and control rules."""
    branches = ("no_type1_drug", "no_type2_drug", "type2_drug_first")
    stages = {
        "all": F.lit(True),
        "type2_dx": F.col("has_type2_dx"),
        **{branch: _case_branch(rules) == branch for branch in branches},
        "glucose_tested": F.col("glucose_tests") > 0,
        "never_abnormal": _has_only_normal_labs(),
        "control": phenotype_label(rules) == CONTROL,
        "unknown": phenotype_label(rules) == UNKNOWN,
    }
    counts = evidence.agg(
        *(F.count_if(cond).alias(stage) for stage, cond in stages.items())
    )
    return counts.unpivot([], list(stages), "stage", "members")
