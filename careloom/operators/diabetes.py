"""Default type 2 diabetes phenotype rules, for sites without their own code lists."""

from careloom.operators.phenotype import PhenotypeRules

# ICD-9 codes for type 1 diabetes, by complication.
_TYPE1_DX = """
    250.01 250.03 250.11 250.13 250.21 250.23 250.31 250.33 250.41 250.43
    250.51 250.53 250.61 250.63 250.71 250.73 250.81 250.83 250.91 250.93
""".split()

# ICD-9 codes for type 2 diabetes, by complication. Most are recorded without a trailing zero.
_TYPE2_DX = """
    250.00 250.02 250.2 250.22 250.3 250.32 250.4 250.42 250.5 250.52
    250.6 250.62 250.7 250.72 250.8 250.82 250.9 250.92
""".split()

# ICD-9 codes for polycystic ovaries, metabolic syndrome, diabetes and abnormal glucose in
# pregnancy, abnormal glucose, glycosuria and diabetes screening.
_RELATED_DX = """
    256.4 277.7 648 648.01 648.02 648.03 648.04 648.81 648.82 648.83 648.84
    790.2 790.21 790.22 790.29 791.5 V77.1
""".split()

# Insulin names as they appear in medication orders.
_TYPE1_DRUGS = [
    "insulin aspart",
    "insulin detemir",
    "insulin glargine",
    "insulin lente",
    "insulin nph",
    "insulin reg",
    "insulin,ultralente",
    "lantus",
]

# Other glucose-lowering drugs by generic and brand name, including the misspellings (and in one
# case the trailing space) that occur in medication orders.
_TYPE2_DRUGS = [
    "acarbose",
    "acetohexamide",
    "actos",
    "amaryl",
    "avandia",
    "chlorpropamide",
    "diabanase",
    "diabeta",
    "diabetamide",
    "diabinase",
    "diabinese",
    "exenatide",
    "glimepiride",
    "glipizide",
    "glucatrol ",
    "glucotrol",
    "glucotrol xl",
    "glyburide",
    "glynase",
    "metformin",
    "micronase",
    "miglitol",
    "nateglinide",
    "pioglitazone",
    "prandin",
    "repaglinide",
    "rosiglitazone",
    "sitagliptin",
    "tolazamide",
    "tolbutamide",
    "troglitazone",
]

# Abnormal-result thresholds by lab test name: A1c in percent, glucose in mg/dL.
_LAB_THRESHOLDS = {
    "HbA1c": 6.0,
    "Hemoglobin A1c": 6.0,
    "Fasting Glucose": 110.0,
    "Fasting blood glucose": 110.0,
    "fasting plasma glucose": 110.0,
    "Glucose": 110.0,
    "glucose": 110.0,
    "Glucose, Serum": 110.0,
}

TYPE2_DIABETES = PhenotypeRules(
    type1_dx=_TYPE1_DX,
    type2_dx=_TYPE2_DX,
    related_dx=_RELATED_DX,
    type1_drug=_TYPE1_DRUGS,
    type2_drug=_TYPE2_DRUGS,
    lab_thresholds=_LAB_THRESHOLDS,
)
