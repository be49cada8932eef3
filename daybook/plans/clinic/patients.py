"""Entity resolution for duplicate patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.joins import look_up
from daybook.sources.tables import Source, Tables


def duplicate_patient_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate patient records, which otherwise split one person's lifetime bills.

    Records match on name and date of birth, or on email address, ignoring case and surrounding
    spaces. Matches are transitive, and each group is identified by its lowest ``patient_id``.
    """
    patients = Tables(spark, source)["patients"]
    name = F.lower(F.trim("patient_name"))
    contact = F.lower(F.trim("contact_info"))
    match_keys = F.array(
        F.when(
            name != "",
            F.concat(F.lit("born "), F.col("dob").cast("string"), F.lit(" "), name),
        ),
        F.when(contact.contains("@"), F.concat(F.lit("mail "), contact)),
    )
    patient_keys = patients.select(
        "patient_id", F.explode(match_keys).alias("mark")
    ).dropna()
    # Link patients to the lowest ID per match key to connect them without generating all pairs.
    duplicate_keys = (
        patient_keys.groupBy("mark")
        .agg(F.min("patient_id").alias("first_id"), F.count("*").alias("bearers"))
        .where(F.col("bearers") > 1)
    )
    edges = look_up(patient_keys, duplicate_keys, "mark", how="inner").select(
        "patient_id", "first_id"
    )
    components = connected_components(edges).toDF("patient_id", "group_id")
    patient_groups = patients.join(components, "patient_id", "left").select(
        "patient_id", F.coalesce("group_id", "patient_id").alias("group_id")
    )
    return look_up(
        patient_groups, components.groupBy("group_id").count(), "group_id"
    ).select("patient_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size"))
