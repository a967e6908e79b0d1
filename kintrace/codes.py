"""Codes from the clinical concept dictionary shared by all facilities, and their report labels."""

# Question concepts (obs.concept_id) on the index-testing form.
TEST_SITE = 21155
ORIGIN_SERVICE = 23877
TEST_DATE = 23879

# Question concepts recorded during contact tracing.
ALLOCATION = 1912
TEST_OFFERED = 165266
TEST_ACCEPTED = 165267
HIV_TESTS = (23779, 23780)
NOT_FOUND = 2031
CARD_NUMBER = 23781
REFERRAL = 1460
TREATMENT_START = 1190
VISIT_QUESTIONS = (NOT_FOUND, TEST_OFFERED, TEST_ACCEPTED, *HIV_TESTS)

# Answer concepts (obs.value_coded).
POSITIVE = 703
NEGATIVE = 664
UNKNOWN = 1067
YES = 1065
DIED = 1366

# Traced relationship types: partners, and parents or guardians with their children.
PARTNER_LINK = 21
FAMILY_LINKS = (3, 6, 12, 13, 14)
TRACED_LINKS = (*FAMILY_LINKS, PARTNER_LINK)

# Other identifiers and thresholds used by the tracing programme.
INDEX_FORM_UUID = "4f215536-f90d-4e0c-81e1-074047eecd68"
DEFAULT_LOCATION_PROPERTY = "default_location"
TRACING_COHORT = 8
PHONE_ATTRIBUTE = 9
ADULT_AGE = 15

# Labels for yes/no answers.
YES_LABEL = "Sim"
NO_LABEL = "Não"

# Labels for the test results that the report treats as valid.
RESULT_LABELS = {POSITIVE: "Positivo", NEGATIVE: "Negativo", UNKNOWN: "Desconhecido"}

# Labels for index patient test sites.
SITE_LABELS = {21154: "Unidade Sanitária", 6403: "Comunidade"}

# Labels for the reasons a contact was not found.
NOT_FOUND_LABELS = {
    DIED: "Óbito",
    2024: "Endereço errado",
    2026: "Mudou de casa",
    2011: "Viajou",
    2032: "Outros motivos",
}

# Labels for an index patient's originating service.
SERVICE_LABELS = {
    1597: "UATS",
    5271: "CPF",
    23876: "Enf. Cirurgia",
    23875: "Enf. Medicina",
    23874: "Enf. Pediatria",
    23873: "Triagem Adulto",
    23872: "Triagem Banco de Socorro",
    23871: "Banco de Socorro",
    1926: "Banco de Sangue",
    23868: "Estomatologia",
    6303: "VBG",
    23870: "Gabinete Médico",
    1596: "Consulta Externa",
    1987: "SAAJ",
    23878: "CPP",
    1978: "CPN",
    1872: "CCR",
    1414: "PNCTL",
    23869: "Maternidade",
    6423: "CCS",
    6142: "APSS-PP",
}
