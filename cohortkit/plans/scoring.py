"""Learned probability that a stay had a culture-proven infection, from all of its diagnosis codes.

A fixed list of codes misses infections that were coded otherwise. Here a logistic regression weighs
every code and code family. Patients are dealt to folds, and each fold is scored by a model fitted on the
others, so no patient's own cultures have a say in the patient's scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.infection import ADMISSION, SabCohort
from cohortkit.session import durable

FOLDS = 5
FEATURES = 1 << 16  # places that codes are hashed to
PENALTY = 1e-3
FAMILY_LETTERS = 3


def code_infection_scores(c: SabCohort, folds: int = FOLDS) -> DataFrame:
    """One row per admission: hadm_id, subject_id, infected (it has an index event) and score (0 to 1).

    Codes count without dots, blanks and case, with their version, and once more as the family of
    their first letters. Stays without codes get the score of having none. Where the other folds hold
    no infected or no uninfected stay, their share of infected stays is the score.
    """
    plain = F.upper(F.regexp_replace("icd_code", "[^A-Za-z0-9]", ""))
    names = F.array(F.concat_ws("/", plain, "icd_version"), F.concat_ws("/", F.substring(plain, 1, FAMILY_LETTERS), F.lit("family"), "icd_version"))
    codes = (c.tables.table("diagnoses_icd", [*ADMISSION, "icd_code", "icd_version"]).select(*ADMISSION, F.explode(names).alias("code"))
             .distinct().groupBy(*ADMISSION).agg(F.sort_array(F.collect_list("code")).alias("codes")))
    infected = c.index_events.select("hadm_id").distinct().withColumn("infected", F.lit(True))
    none = F.expr("cast(array() as array<string>)")
    stays = (c.tables.table("admissions", ADMISSION).join(codes, ADMISSION, "left").join(infected, "hadm_id", "left")
             .select(*ADMISSION, F.coalesce("infected", F.lit(False)).alias("infected"), F.coalesce("codes", none).alias("codes"),
                     F.pmod(F.xxhash64("subject_id"), F.lit(folds)).cast("int").alias("fold")))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="codes", outputCol="features").transform(stays)
    known = durable(hashed.withColumn("label", F.col("infected").cast("double")).drop("codes"))
    sizes = {r["fold"]: (r["n"], r["ill"]) for r in known.groupBy("fold").agg(F.count("*").alias("n"), F.count_if("infected").alias("ill")).collect()}

    scored = [known.select("hadm_id", "subject_id", "infected", F.lit(0.0).alias("score")).limit(0)]
    for fold in sorted(sizes):
        own, others = known.filter(F.col("fold") == fold), known.filter(F.col("fold") != fold)
        n, ill = (sum(size[i] for f, size in sizes.items() if f != fold) for i in (0, 1))
        if 0 < ill < n:
            # plain weights keep rare codes, which tell little, near zero
            model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50).fit(others)
            own = model.transform(own).withColumn("score", vector_to_array("probability")[1])
        else:
            own = own.withColumn("score", F.lit(ill / n if n else 0.0))
        scored.append(own.select("hadm_id", "subject_id", "infected", "score"))
    return reduce(DataFrame.unionByName, scored)
