"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (`<folder>/<table>.parquet`) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; each composes the
operators over the whole input tables.  Jobs that store tables write below
the session's checkpoint folder (`spark.checkpoint.dir`), one new folder per
run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx as AP
from .operators import clean as C
from .operators import companies as CO
from .operators import detect as D
from .operators import eda as EDA
from .operators import enrich as E
from .operators import explain as X
from .operators import features as FT
from .operators import history as H
from .operators import inject as I
from .operators import model_runs as MR
from .operators import purchases as P
from .operators import quality as Q
from .operators import reports as R
from .operators import review as RV
from .operators import star as S
from .operators.iforest import NODE_SCHEMA
from .plans import etl as ETL
from .plans import delivery_scores as DS
from .plans.deliveries import delivered_awards, load_deliveries
from .plans.detection import fit_frame, run_detection, score_frame
from .plans.load import build_load
from .session import apply_scale_conf, materialize, new_work_dir
from .sources import award_csv, delivered_text, flag_store, store
from .sources import tables as T

KEY = C.KEY


def _feed(spark, d):
    apply_scale_conf(spark)
    return T.award_feed(spark, d)


def _clean(spark, d):
    return C.clean_awards(_feed(spark, d))


def _load(spark, d, preset="full"):
    return build_load(_feed(spark, d), T.loaded_vendors(spark, d), preset=preset)


def _frame(spark, d):
    return FT.analysis_frame(_load(spark, d).wide)


def _detection(spark, d, tune=False):
    return run_detection(_load(spark, d).wide, tune=tune)


# Cleaning ------------------------------------------------------------------

def sample_awards(spark: SparkSession, d: str, n: int = 50_000) -> DataFrame:
    return award_csv.sample_awards(_feed(spark, d), n)


def drop_incomplete(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_incomplete(_feed(spark, d)).select(
        KEY, "recipient_name", "total_dollars_obligated", "source_file", "source_line")


def coerce_amounts(spark: SparkSession, d: str) -> DataFrame:
    return C.coerce_amounts(_feed(spark, d)).select(
        KEY, "source_file", "source_line", "total_dollars_obligated", "current_total_value", "potential_total_value")


def filter_min_value(spark: SparkSession, d: str) -> DataFrame:
    return C.filter_min_value(C.coerce_amounts(_feed(spark, d))).select(
        KEY, "source_file", "source_line", "total_dollars_obligated")


def normalize_text(spark: SparkSession, d: str) -> DataFrame:
    return C.normalize_text(_feed(spark, d)).select(
        "source_file", "source_line", "recipient_name", "recipient_name_raw", "recipient_state_code",
        "awarding_agency", "funding_agency", "naics_code")


def derive_award_calendar(spark: SparkSession, d: str) -> DataFrame:
    return C.derive_award_calendar(_feed(spark, d)).select(
        "source_file", "source_line", "action_date", "award_day_of_year", "award_month", "fiscal_year",
        "period_start", "period_end")


def dedupe_awards(spark: SparkSession, d: str) -> DataFrame:
    return C.dedupe_awards(_feed(spark, d)).select(
        KEY, "source_file", "source_line", "total_dollars_obligated", "action_date")


def clean_awards(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d)


def cleaning_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Quarantines the rejected rows, with counts per reason beside them, and returns them read back."""
    rejects = C.cleaning_rejects(_feed(spark, d))
    run_dir = new_work_dir(spark, "quarantine")
    path = os.path.join(run_dir, "rows")
    store.write_table(C.write_rejects(rejects, path), os.path.join(run_dir, "counts"))
    return C.read_rejects(spark, path).select(KEY, "source_file", "source_line", "reason")


def award_history(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered version of each award, with its change of amount and the file that replaced it."""
    return H.award_history(_feed(spark, d))


def delivery_columns(spark: SparkSession, d: str) -> DataFrame:
    """How full each column of the delivered files is."""
    apply_scale_conf(spark)
    return delivered_text.column_fill(T.read_table(spark, d, "award_files"))


# Enrichment ----------------------------------------------------------------

def price_outliers(spark: SparkSession, d: str) -> DataFrame:
    return E.price_outliers(_clean(spark, d))


def category_zscores(spark: SparkSession, d: str) -> DataFrame:
    """Stores the record table with each award's category mean, deviation and z-score, and returns them from it."""
    clean, loaded = _clean(spark, d), T.loaded_vendors(spark, d)
    scores = E.category_zscores(clean).select(KEY, "category_mean", "category_std", "zscore_within_category")
    records = S.build_records(clean, loaded).join(scores, KEY)
    folder = new_work_dir(spark, "category_zscores")
    stored = store.write_table(records, os.path.join(folder, "records"), store.RECORDS_SCHEMA)
    return stored.join(clean.select(KEY, "naics_code"), KEY).select(
        KEY, "naics_code", "total_dollars_obligated", "category_mean", "category_std", "zscore_within_category")


def split_purchases(spark: SparkSession, d: str) -> DataFrame:
    """Small awards that add up to the limit for simplified acquisition within a week."""
    return P.split_purchases(_clean(spark, d))


def vendor_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Stores the vendor table with every vendor's number of awards, and returns names and numbers from it."""
    clean, loaded = _clean(spark, d), T.loaded_vendors(spark, d)
    vendors = _vendor_table(spark, loaded, S.build_vendors(clean, loaded))
    counted = vendors.drop("vendor_frequency").join(E.vendor_frequency(clean, loaded), "recipient_name")
    stored = store.write_table(counted, os.path.join(new_work_dir(spark, "vendor_frequency"), "vendors"), store.VENDORS_SCHEMA)
    # A name that is stored under two ids is one vendor here.
    return stored.select("recipient_name", "vendor_frequency").distinct()


def category_profile(spark: SparkSession, d: str) -> DataFrame:
    return E.category_profile(_clean(spark, d))


# Star schema and load --------------------------------------------------------

def _vendor_table(spark, loaded, new) -> DataFrame:
    """The vendors stored by earlier loads with the new ones appended, as read back."""
    path = os.path.join(new_work_dir(spark, "vendors"), "vendors")
    store.write_table(loaded, path, store.VENDORS_SCHEMA)
    return store.write_table(new.withColumn("created_at", F.current_timestamp()), path, store.VENDORS_SCHEMA, mode="append")


def build_vendors(spark: SparkSession, d: str) -> DataFrame:
    """Appends the vendors that aren't stored yet to the vendor table, and returns them from it."""
    loaded = T.loaded_vendors(spark, d)
    table = _vendor_table(spark, loaded, S.build_vendors(_clean(spark, d), loaded))
    return table.join(loaded.select("vendor_id"), "vendor_id", "left_anti").select(*S.VENDOR_COLUMNS)


def build_contracts(spark: SparkSession, d: str) -> DataFrame:
    return S.build_contracts(_clean(spark, d))


def build_records(spark: SparkSession, d: str) -> DataFrame:
    return S.build_records(_clean(spark, d), T.loaded_vendors(spark, d)).drop(
        "recipient_name", "naics_code", "source_file", "source_line")


def write_star_schema(spark: SparkSession, d: str) -> DataFrame:
    clean = _clean(spark, d)
    loaded = T.loaded_vendors(spark, d)
    new = S.build_vendors(clean, loaded)
    vendors = store.conform(loaded, store.VENDORS_SCHEMA).unionByName(
        store.conform(new.withColumn("created_at", F.current_timestamp()), store.VENDORS_SCHEMA))
    return store.write_star_schema(vendors, S.build_contracts(clean), S.build_records(clean, loaded, new),
                                   new_work_dir(spark, "star"))


def etl_load(spark: SparkSession, d: str) -> DataFrame:
    run = ETL.run_etl(_feed(spark, d), T.loaded_vendors(spark, d), new_work_dir(spark, "etl"))
    return run.rows()


def sample_etl_load(spark: SparkSession, d: str, n: int = 50_000) -> DataFrame:
    raw = award_csv.sample_awards(_feed(spark, d), n)
    run = ETL.run_etl(raw, T.loaded_vendors(spark, d), new_work_dir(spark, "sample_etl"), preset="sample")
    return run.rows()


def load_csv_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Loads the delivered CSV texts of the award_files table."""
    apply_scale_conf(spark)
    return load_deliveries(T.read_table(spark, d, "award_files"), T.loaded_vendors(spark, d),
                           new_work_dir(spark, "deliveries")).rows()


def load_summary(spark: SparkSession, d: str) -> DataFrame:
    raw = _feed(spark, d)
    clean = C.clean_awards(raw)
    loaded = T.loaded_vendors(spark, d)
    return Q.load_summary(raw, clean, loaded, S.build_vendors(clean, loaded), E.with_category_zscores(clean))


def _with_injected(spark, d, job, inject):
    """Stores the real records and vendors, appends what `inject` makes of them, and returns the injected rows.

    `inject` takes the clean awards and the stored vendors of earlier loads.
    """
    clean, loaded = materialize(_clean(spark, d)), T.loaded_vendors(spark, d)
    new = S.build_vendors(clean, loaded)
    rows = materialize(inject(clean, loaded))
    return ETL.append_injected(rows, S.build_records(clean, loaded, new), _vendor_table(spark, loaded, new), new_work_dir(spark, job))


def inject_value_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Appends labelled high-value records to the record table, and returns them from it."""
    stored = _with_injected(spark, d, "value_outliers", lambda clean, loaded: I.value_outliers(clean))
    return stored.select("naics_code", "recipient_name", KEY, "total_dollars_obligated", "is_synthetic_anomaly", "synthetic_anomaly_type")


def inject_vendor_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Appends labelled vendors with changed punctuation, and a copied record for each, to the stored tables."""
    stored = _with_injected(spark, d, "vendor_duplicates",
                            lambda clean, loaded: I.vendor_duplicates(clean, E.vendor_frequency(clean, loaded), loaded))
    return stored.select("original_name", "synthetic_name", F.col(KEY).alias("copied_award_key"), "total_dollars_obligated",
                         "is_synthetic_anomaly", "synthetic_anomaly_type")


def inject_sample_profile(spark: SparkSession, d: str, n: int = 50_000) -> DataFrame:
    return I.inject_sample_profile(C.clean_awards(award_csv.sample_awards(_feed(spark, d), n)))


# Detection -------------------------------------------------------------------

def analysis_frame(spark: SparkSession, d: str) -> DataFrame:
    """The detectors' input, listed by record key (a range-partitioned sort)."""
    return _frame(spark, d).select(*FT.ANALYSIS_COLUMNS).orderBy("record_key")


def engineer_features(spark: SparkSession, d: str) -> DataFrame:
    return FT.engineer_features(_frame(spark, d)).drop("is_real")


def standardize_features(spark: SparkSession, d: str) -> DataFrame:
    return FT.standardize_features(FT.engineer_features(_frame(spark, d))).drop("is_real")


def zscore_flags(spark: SparkSession, d: str) -> DataFrame:
    return D.zscore_flags(_frame(spark, d))


def iforest_fit(spark: SparkSession, d: str) -> DataFrame:
    """The fitted trees as a node table (tree, node, split feature, threshold, children, leaf path)."""
    forest = fit_frame(_frame(spark, d)).forest
    feats = F.element_at(F.array(*[F.lit(f) for f in FT.FEATURES]), F.col("feature") + 1)
    nodes = spark.createDataFrame(forest.nodes(), NODE_SCHEMA).drop("size")
    return nodes.withColumn("feature_name", F.when(F.col("feature") >= 0, feats))


def iforest_scores(spark: SparkSession, d: str) -> DataFrame:
    scored, _ = score_frame(_frame(spark, d))
    return scored.select("record_key", "isolation_forest_score")


def iforest_flags(spark: SparkSession, d: str) -> DataFrame:
    scored, _ = score_frame(_frame(spark, d))
    return D.iforest_flags(scored).select("record_key", "isolation_forest_score", "isolation_forest_flagged")


def evaluate_detectors(spark: SparkSession, d: str) -> DataFrame:
    return _detection(spark, d).metrics


def tune_contamination(spark: SparkSession, d: str) -> DataFrame:
    scored, _ = score_frame(_frame(spark, d))
    return D.tune_contamination(scored)


def explain_flags(spark: SparkSession, d: str) -> DataFrame:
    flagged = _detection(spark, d).frame
    rows = flagged.where(F.col("zscore_flagged") | F.col("isolation_forest_flagged"))
    return X.explain_flags(rows).select(
        "record_key", "risk_factor_explanation", "risk_factor_1", "risk_factor_2", "risk_factor_3")


def classify_flags(spark: SparkSession, d: str) -> DataFrame:
    flagged = _detection(spark, d).frame
    rows = flagged.where(F.col("zscore_flagged") | F.col("isolation_forest_flagged"))
    return X.classify_flags(rows).select("record_key", "flag_type")


BUILD_FLAG_COLUMNS = [
    "flag_id", "record_key", "isolation_forest_score", "isolation_forest_flagged", "zscore_deviation",
    "zscore_flagged", "flag_type", "risk_factor_explanation", "contamination_threshold", "model_version",
    "analyst_feedback", "is_synthetic_anomaly", "flagged_at",
]


def build_flags(spark: SparkSession, d: str) -> DataFrame:
    return _detection(spark, d).flags.select(*BUILD_FLAG_COLUMNS)


def _store_run(spark, d, det) -> DataFrame:
    """Store the run's flags as version v1.0 and its reports beside them; return the stored rows."""
    run_dir = new_work_dir(spark, "detection")
    folder = os.path.join(run_dir, "flag_store")
    flag_store.create(T.prior_flags(spark, d), folder)
    stored = flag_store.replace_model_flags(det.flags.withColumnRenamed("record_key", KEY), X.MODEL_VERSION, folder)
    v = stored.where(F.col("model_version") == X.MODEL_VERSION)
    reviewed = flag_store.with_feedback(v, flag_store.feedback(spark, folder))
    store.write_table(det.metrics, os.path.join(run_dir, "detector_metrics"))
    store.write_table(R.flags_by_type(v), os.path.join(run_dir, "flags_by_type"))
    store.write_table(R.actionability_rate(reviewed), os.path.join(run_dir, "actionability"))
    return v.withColumnRenamed(KEY, "record_key").select(
        "record_key", "isolation_forest_score", "isolation_forest_flagged", "zscore_flagged", "flag_type",
        "risk_factor_explanation", "model_version")


def detection_run(spark: SparkSession, d: str) -> DataFrame:
    return _store_run(spark, d, _detection(spark, d))


def detection_run_tuned(spark: SparkSession, d: str) -> DataFrame:
    det = _detection(spark, d, tune=True)
    return _store_run(spark, d, det).withColumn("contamination", F.lit(det.contamination))


def score_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Scores the delivered files' awards with a forest and statistics learnt from the award feed, as stored."""
    folder = new_work_dir(spark, "base_model")
    DS.store_base_model(_feed(spark, d), T.loaded_vendors(spark, d), folder)
    return DS.score_awards(delivered_awards(T.read_table(spark, d, "award_files")), folder)


def detector_recall_by_type(spark: SparkSession, d: str) -> DataFrame:
    return D.detector_recall_by_type(_detection(spark, d).frame)


def detection_coverage(spark: SparkSession, d: str) -> DataFrame:
    return Q.detection_coverage(_clean(spark, d), T.prior_flags(spark, d))


def flagged_contracts(spark: SparkSession, d: str) -> DataFrame:
    return R.flagged_contracts(T.prior_flags(spark, d), _clean(spark, d))


# Review ----------------------------------------------------------------------

def overview_kpis(spark: SparkSession, d: str) -> DataFrame:
    return R.overview_kpis(_clean(spark, d), T.prior_flags(spark, d))


def flags_by_type(spark: SparkSession, d: str) -> DataFrame:
    return R.flags_by_type(_prior(spark, d))


def _prior(spark, d):
    apply_scale_conf(spark)
    return T.prior_flags(spark, d)


def actionability_rate(spark: SparkSession, d: str) -> DataFrame:
    return R.actionability_rate(_prior(spark, d))


def review_progress(spark: SparkSession, d: str) -> DataFrame:
    return R.review_progress(_prior(spark, d))


def agency_summary(spark: SparkSession, d: str) -> DataFrame:
    return R.agency_summary(_clean(spark, d), T.prior_flags(spark, d))


def review_queue(spark: SparkSession, d: str) -> DataFrame:
    return R.review_queue(T.prior_flags(spark, d), _clean(spark, d))


def list_agencies(spark: SparkSession, d: str) -> DataFrame:
    return R.list_agencies(_clean(spark, d))


def flag_report(spark: SparkSession, d: str) -> DataFrame:
    return R.flag_report(R.flag_details(T.prior_flags(spark, d), _clean(spark, d)))


def apply_feedback(spark: SparkSession, d: str) -> DataFrame:
    """Stores the flags' feedback as a table beside the flags, with counts of ignored verdicts."""
    flags, verdicts = _prior(spark, d), T.verdicts(spark, d)
    out = new_work_dir(spark, "feedback")
    store.write_table(RV.feedback_rejects(verdicts, flags), os.path.join(out, "ignored_verdicts"))
    return store.write_table(RV.apply_feedback(flags, verdicts), os.path.join(out, "feedback"))


def compare_model_runs(spark: SparkSession, d: str) -> DataFrame:
    """Which awards version v1.0 newly flags, still flags or no longer flags, against v0.9."""
    return MR.compare_model_runs(_prior(spark, d), T.verdicts(spark, d))


def score_cutoff_from_reviews(spark: SparkSession, d: str) -> DataFrame:
    """How far down the forest's ranking verdicts still meet the actionability target."""
    return MR.score_cutoff_from_reviews(_prior(spark, d), T.verdicts(spark, d))


def audit_events(spark: SparkSession, d: str) -> DataFrame:
    """Appends the audit rows to an append-only log (keyed by source and id) and returns the log."""
    apply_scale_conf(spark)
    rows = RV.audit_events(T.verdicts(spark, d), T.app_events(spark, d))
    path = os.path.join(new_work_dir(spark, "audit"), "audit_log")
    RV.append_audit(rows, path)
    return spark.read.parquet(path).select(*RV.AUDIT_COLUMNS)


def recent_audit(spark: SparkSession, d: str) -> DataFrame:
    apply_scale_conf(spark)
    return RV.recent_audit(RV.audit_events(T.verdicts(spark, d), T.app_events(spark, d)))


def orphan_check(spark: SparkSession, d: str) -> DataFrame:
    clean = _clean(spark, d)
    loaded = T.loaded_vendors(spark, d)
    new = S.build_vendors(clean, loaded)
    vendors = loaded.select("vendor_id").unionByName(new.select("vendor_id"))
    return Q.orphan_check(clean, T.prior_flags(spark, d), T.verdicts(spark, d), T.app_events(spark, d),
                          S.build_records(clean, loaded, new), vendors, S.build_contracts(clean))


def constraint_check(spark: SparkSession, d: str) -> DataFrame:
    return Q.constraint_check(_feed(spark, d), T.loaded_vendors(spark, d), T.prior_flags(spark, d),
                              T.verdicts(spark, d))


def similar_vendors(spark: SparkSession, d: str) -> DataFrame:
    """Companies that may have registered twice under slightly different names."""
    apply_scale_conf(spark)
    return CO.similar_vendors(T.read_table(spark, d, "vendor_registrations"))


def company_awards(spark: SparkSession, d: str) -> DataFrame:
    """What each company wins under all its names, those of the award feed, the delivered files and the registrations."""
    columns = ["recipient_name", "total_dollars_obligated"]
    awards = _clean(spark, d).select(*columns).unionByName(delivered_awards(T.read_table(spark, d, "award_files")).select(*columns))
    return CO.company_awards(T.read_table(spark, d, "vendor_registrations"), awards, new_work_dir(spark, "companies"))


# Exploratory statistics ------------------------------------------------------

def amount_profile(spark: SparkSession, d: str) -> DataFrame:
    return EDA.amount_profile(_clean(spark, d))


def amount_histogram(spark: SparkSession, d: str) -> DataFrame:
    return EDA.amount_histogram(_clean(spark, d))


def zscore_histogram(spark: SparkSession, d: str) -> DataFrame:
    return EDA.zscore_histogram(E.with_category_zscores(_clean(spark, d)))


def zscore_bands(spark: SparkSession, d: str) -> DataFrame:
    return EDA.zscore_bands(E.with_category_zscores(_clean(spark, d)))


def top_vendors(spark: SparkSession, d: str) -> DataFrame:
    return EDA.top_vendors(_clean(spark, d))


def vendor_frequency_distribution(spark: SparkSession, d: str) -> DataFrame:
    return EDA.vendor_frequency_distribution(_clean(spark, d))


def awards_by_day(spark: SparkSession, d: str) -> DataFrame:
    return EDA.awards_by_day(_clean(spark, d))


def awards_by_month(spark: SparkSession, d: str) -> DataFrame:
    return EDA.awards_by_month(_clean(spark, d))


def agency_spend(spark: SparkSession, d: str) -> DataFrame:
    return EDA.agency_spend(_clean(spark, d))


def synthetic_comparison(spark: SparkSession, d: str) -> DataFrame:
    return EDA.synthetic_comparison(_frame(spark, d))


def eda_summary(spark: SparkSession, d: str) -> DataFrame:
    return EDA.eda_summary(E.with_category_zscores(_clean(spark, d)))


# Approximate variants --------------------------------------------------------

def approx_amount_profile(spark: SparkSession, d: str) -> DataFrame:
    return AP.approx_amount_profile(_clean(spark, d))


def approx_category_profile(spark: SparkSession, d: str) -> DataFrame:
    return AP.approx_category_profile(_clean(spark, d))


def approx_overview_kpis(spark: SparkSession, d: str) -> DataFrame:
    return AP.approx_overview_kpis(_clean(spark, d), T.prior_flags(spark, d))


def approx_zscore_bands(spark: SparkSession, d: str) -> DataFrame:
    return AP.approx_zscore_bands(_clean(spark, d))
