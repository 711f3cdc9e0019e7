"""Small hand-built inputs for the unit tests."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

from spendlens.sources.tables import RAW_AWARD_COLUMNS

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_AWARD_COLUMNS]
                        + [StructField("source_file", StringType()), StructField("source_line", LongType())])


def raw_rows(spark, rows):
    """Raw feed rows from dicts; unspecified columns are NULL, positions default to f1.csv and the row index."""
    out = []
    for i, r in enumerate(rows):
        base = {c: None for c in RAW_AWARD_COLUMNS}
        base.update({"award_id_piid": "P", "source_file": "f1.csv", "source_line": i + 1})
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def award(key, name="HARBOR PUMPS", amount="812.40", **kw):
    """A raw row that passes every cleaning rule unless `kw` changes it."""
    d = {"contract_award_unique_key": key, "recipient_name": name, "total_dollars_obligated": amount,
         "naics_code": "423830", "action_date": "2023-05-09", "action_date_fiscal_year": "2023",
         "awarding_agency_name": "Coast Survey"}
    d.update(kw)
    return d
