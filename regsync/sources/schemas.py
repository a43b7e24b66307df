"""Declared schemas of the registry source tables.

Sources are read with these schemas rather than inferred ones, so a drifted
file fails loudly instead of changing a feed's text silently.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

S, I, L, D = StringType(), IntegerType(), LongType(), DateType()
TS = TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LAB_COLUMNS = ["b12", "vitamind", "htlvorhiv", "sedrateorcrp", "rf", "ana", "dsdna", "ssaorssb",
               "vdrl", "ace", "chestxray", "borrelia", "vlcfa", "lactateorpyruvate", "upscreen",
               "cbc"]

SYMPTOM_COLUMNS = ["atm", "opticneuritis", "ino", "motorweakness", "sensorydisturbance", "ataxia",
                   "bladderdisturbance", "boweldisturbance", "myelopathy", "cogdisturbance",
                   "visualloss"]

SCHEMAS: dict[str, StructType] = {
    "cohort_members": _schema(("subjectid", L)),
    "subject_aliases": _schema(("subjectid", L), ("alias_type", S), ("alias_term1", S)),
    "subject_phi": _schema(
        ("subjectid", L), ("firstname", S), ("lastname", S), ("middlename", S), ("suffix", S),
        ("altlastname", S), ("dob", D), ("birthcountry", S), ("motherbirthcountry", S),
        ("fatherbirthcountry", S)),
    "subject_profile": _schema(
        ("subjectid", L), ("handedness", S), ("aa_flag", I), ("caucasian_flag", I),
        ("hispanic_flag", I), ("asianpacific_flag", I), ("specialpops_flag", I), ("other_flag", I),
        ("familyhxofms", S), ("gender", S), ("drinkfreq", I), ("smokerstatus", S), ("numcigs", I),
        ("caffeinefreq", I), ("overweight", I), ("owtchild", I), ("owtteen", I),
        ("owtyoungadult", I), ("owtadult", I), ("owtolder", I), ("yrseducation", I),
        ("yrrrsp", I), ("ageofonset", I), ("onsetyear", I)),
    "relapses": _schema(
        ("attackid", L), ("subjectid", L), ("attackyr", I), ("attackmo", I), ("attackdy", I),
        ("on", I), ("onside", S), ("cer", I), ("ltm", I), ("cog", I), ("bs", I), ("sc", I),
        ("lts", I), ("unk", I), ("steroids", I), ("fullyrecovered", I), ("entered_at", TS)),
    "clinic_visits": _schema(
        ("visitid", L), ("subjectid", L), ("examdate", D), ("ageatexam", I),
        ("diseaseduration", I), ("diseasecourse", S), ("msss", DecimalType(4, 2)),
        *[(c, I) for c in SYMPTOM_COLUMNS], ("entered_at", TS)),
    "visit_tests": _schema(
        ("visitid", L), ("actualedss", DecimalType(3, 1)), ("visual", I), ("brainstem", I),
        ("pyramidal", I), ("cerebellar", I), ("sensory", I), ("bowel", I), ("mental", I),
        ("totalscore", I), ("incompletereason", S), ("incompletedetails", S), ("score", I),
        ("sdmtincompletereason", S), ("sdmtincompletedetails", S),
        ("walk_trial1", DecimalType(5, 1)), ("walk_trial2", DecimalType(5, 1)), ("trial1afo", I),
        ("trial1assistivedevice", S), ("trial2assistivedevice", S),
        ("trial1incompletereason", S), ("trial2incompletereason", S)),
    "peg_tests": _schema(
        ("visitid", L), ("handtested", S), ("trial1", DecimalType(5, 1)),
        ("trial2", DecimalType(5, 1)), ("trial1incompletereason", S),
        ("trial2incompletereason", S)),
    "lab_panels": _schema(("visitid", L), *[(c, S) for c in LAB_COLUMNS]),
    "treatment_episodes": _schema(
        ("treatmentid", L), ("subjectid", L), ("treatmenttypeid", L), ("startdate", S),
        ("enddate", S), ("dosage", S), ("stoppedefficacy", I), ("entered_at", TS)),
    "treatment_types": _schema(("treatmenttypeid", L), ("treatmenttype", S), ("class", S)),
    "partner_subject_feed": _schema(
        ("file_name", S), ("line_no", I), ("source_id", S), ("external_identifier", S),
        ("first_name", S), ("last_name", S), ("dob", S), ("gender", S), ("handedness", S),
        ("gb_of_c_stat3", S), ("gb_of_c_cd40", S), ("gb_of_a_eps15l1", S), ("mri_ms_id", S)),
}

SOURCE_TABLES = list(SCHEMAS)

_LINE = [("file_name", S), ("line_no", I), ("external_identifier", S), ("patient_external_identifier", S),
         ("patient_source_id", S), ("source_id", S)]

# Tables exchanged with others: the partner study's further deliveries, all text but for the
# line number, and the records that the receiving registry holds.
EXCHANGE_SCHEMAS: dict[str, StructType] = {
    "partner_visit_feed": _schema(*_LINE, *[(c, S) for c in (
        "date", "age_at_visit", "msss", "edss", "fssc_visual", "fssc_brainstem", "fssc_pyramidal",
        "fssc_cerebellar", "fssc_sensory", "fssc_bowel", "fssc_mental", "pasat_score",
        "nhpt_dominant_time", "nhpt_nondominant_time", "timed_walk_trial1_time",
        "timed_walk_trial2_time", "timed_walk_trial1_incomplete_details",
        "timed_walk_trial2_incomplete_details", "disease_course", "disease_duration", "sdmt_score",
        "csf_igg", "csf_ocb", "csf_cell_count", "brain_volume", "white_matter_volume",
        "grey_matter_volume", "cortical_grey_matter_volume", "ventricular_csf_volume", "mri_date",
        "nhpt_nondominant_incomplete_details", "nhpt_dominant_incomplete_details",
        "ambulation_index")]),
    "partner_attack_feed": _schema(*_LINE, *[(c, S) for c in (
        "year", "month", "day", "optic_neuritis", "optic_neuritis_side", "cerebellar",
        "long_tract_motor", "cognitive", "brainstem", "spinal_cord", "long_tract_sensory",
        "unknown_system_affected", "steroids_used", "fully_recovered")]),
    "partner_treatment_feed": _schema(*_LINE, *[(c, S) for c in (
        "start_date", "end_date", "name", "category", "dosage", "treatment_stopped_due_to_efficacy")]),
    "registry_targets": _schema(("record_id", L), ("collection", S), ("source_id", S),
                                ("external_identifier", S), ("body", S)),
}

# Key used to spot conflicting repeats; the first column unless stated here.
CONFLICT_KEYS: dict[str, list[str]] = {
    "partner_subject_feed": ["file_name", "line_no"],
}


def conflict_key(table: str) -> list[str]:
    return CONFLICT_KEYS.get(table, [SCHEMAS[table].fields[0].name])
