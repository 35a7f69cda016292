"""Rule dictionaries: skill families, skill lexicons and city gazetteers.

The values are data that define the published reports; they are kept here as
plain ordered lists so each report can pick its own dictionary. A family is a
(name, words) pair; a posting has the family when any word occurs as a whole
word. Order matters: it is the tie order of the city report and the row order
of the long-form outputs.
"""

# Skill families of the salary report (also used by the monthly trend,
# the city x skill salary table and the salary regression).
SALARY_FAMILIES = [
    ("Excel/Office", ["excel", "microsoft", "office"]),
    ("SQL/Database", ["sql", "mysql", "database"]),
    ("Python", ["python"]),
    ("Java", ["java"]),
    ("SAP/ERP", ["sap", "erp"]),
    ("Sales/Marketing", ["sales", "marketing"]),
    ("Accounting/Finance", ["accounting", "keuangan", "finance"]),
    ("Design/UI-UX", ["design", "desain", "figma", "ui", "ux"]),
    ("Cloud (AWS/Azure)", ["aws", "azure", "cloud"]),
    ("Digital Marketing", ["seo", "digital", "ads"]),
    ("Leadership", ["leadership", "kepemimpinan"]),
    ("Communication", ["komunikasi", "communication"]),
    ("English Proficiency", ["inggris", "english"]),
    ("Teamwork", ["tim", "team", "teamwork"]),
]

# Skill families of the geography report.
GEO_FAMILIES = [
    ("Excel/Office", ["excel", "microsoft", "office"]),
    ("Sales/Marketing", ["sales", "marketing"]),
    ("SQL/Database", ["sql", "mysql", "database"]),
    ("Python", ["python"]),
    ("SAP/ERP", ["sap", "erp"]),
    ("Communication", ["komunikasi", "communication"]),
    ("Teamwork", ["tim", "team", "teamwork"]),
    ("Design/UI-UX", ["design", "desain", "figma", "ui", "ux"]),
    ("Accounting", ["accounting", "keuangan", "finance"]),
    ("Digital Marketing", ["seo", "digital", "ads"]),
    ("Leadership", ["leadership", "kepemimpinan"]),
    ("English", ["inggris", "english"]),
]

# Skill families behind the static charts.
CHART_FAMILIES = [
    ("Excel/Office", ["excel", "microsoft", "office"]),
    ("Sales/Marketing", ["sales", "marketing"]),
    ("Communication", ["komunikasi", "communication"]),
    ("Teamwork", ["tim", "team", "teamwork"]),
    ("SQL/Database", ["sql", "mysql", "database"]),
    ("Python", ["python"]),
    ("SAP/ERP", ["sap", "erp"]),
    ("Design/UI-UX", ["design", "desain", "figma"]),
    ("Accounting", ["accounting", "keuangan"]),
    ("Leadership", ["leadership", "kepemimpinan"]),
]

# Chart families counted as soft skills in the hard/soft totals; the rest are hard.
CHART_SOFT_FAMILIES = ["Communication", "Teamwork", "Leadership"]

# Skill families of the dashboard.
DASHBOARD_FAMILIES = [
    ("Excel/Office", ["excel", "microsoft", "office"]),
    ("Sales/Marketing", ["sales", "marketing"]),
    ("SQL/Database", ["sql", "mysql", "database"]),
    ("Python", ["python"]),
    ("SAP/ERP", ["sap", "erp"]),
    ("Design/UI-UX", ["design", "desain", "figma", "ui", "ux"]),
    ("Accounting", ["accounting", "keuangan", "finance"]),
    ("Digital Marketing", ["seo", "digital", "ads"]),
    ("Cloud (AWS/Azure)", ["aws", "azure", "cloud"]),
    ("Java", ["java"]),
    ("Communication", ["komunikasi", "communication"]),
    ("Teamwork", ["tim", "team", "teamwork"]),
    ("Leadership", ["leadership", "kepemimpinan"]),
    ("English", ["inggris", "english"]),
    ("Detail Oriented", ["teliti", "detail"]),
    ("Problem Solving", ["problem", "solving"]),
]

# The four requirement flags of the cleaned table, searched in requirements
# and responsibilities together.
REQUIREMENT_FLAGS = [
    ("req_sales", ["sales", "marketing"]),
    ("req_excel_office", ["excel", "microsoft", "office"]),
    ("req_komunikasi", ["komunikasi", "communication"]),
    ("req_english", ["inggris", "english"]),
]

# Main skill lexicon: 48 hard and 29 soft words.
MAIN_HARD_SKILLS = (
    "excel microsoft office word powerpoint python java php javascript react "
    "sql mysql database tableau sap erp seo sem digital accounting finance "
    "keuangan teknik komputer software ui ux design desain pemasaran cloud aws "
    "azure docker git linux figma photoshop laravel node.js html css mongodb "
    "kubernetes c# c++ sales marketing").split()
MAIN_SOFT_SKILLS = (
    "komunikasi communication tim team teamwork kolaborasi teliti detail jujur "
    "disiplin gigih kreatif creative mandiri independent leadership kepemimpinan "
    "problem solving analitis inggris english interpersonal negotiation "
    "negoisasi presentasi presentation inovatif innovative").split()

# Exploration lexicon: 36 hard and 22 soft words.
EDA_HARD_SKILLS = (
    "sales marketing excel microsoft office word powerpoint python java php "
    "javascript js react sql mysql database tableau sap erp seo sem digital ads "
    "accounting finance keuangan teknik komputer software ui ux design desain "
    "pemasaran pajak cloud").split()
EDA_SOFT_SKILLS = (
    "komunikasi communication tim team teamwork kolaborasi teliti detail jujur "
    "disiplin gigih kreatif creative mandiri independent leadership kepemimpinan "
    "problem solving analitis inggris english").split()

# Analysis gazetteer: (keyword, city), first keyword contained in the
# location (ignoring case) wins.
ANALYSIS_GAZETTEER = [
    ("Jakarta Selatan", "Jakarta"), ("Jakarta Pusat", "Jakarta"),
    ("Jakarta Timur", "Jakarta"), ("Jakarta Barat", "Jakarta"),
    ("Jakarta Utara", "Jakarta"), ("Jakarta Raya", "Jakarta"),
    ("DKI Jakarta", "Jakarta"), ("DKI-Jakarta", "Jakarta"),
    ("Kebayoran", "Jakarta"), ("Menteng", "Jakarta"), ("Kuningan", "Jakarta"),
    ("Senayan", "Jakarta"), ("Sudirman", "Jakarta"),
    ("Surabaya", "Surabaya"), ("Bandung", "Bandung"), ("Semarang", "Semarang"),
    ("Tangerang", "Tangerang"), ("Bekasi", "Bekasi"), ("Denpasar", "Denpasar"),
    ("Medan", "Medan"), ("Yogyakarta", "Yogyakarta"), ("Malang", "Malang"),
    ("Makassar", "Makassar"), ("Pekalongan", "Pekalongan"), ("Bogor", "Bogor"),
    ("Depok", "Depok"),
]

# Dashboard gazetteer: (keywords, city), on the lower-cased location.
DASHBOARD_GAZETTEER = [
    (["jakarta", "kebayoran", "menteng", "kuningan", "senayan", "sudirman"], "Jakarta"),
    (["surabaya"], "Surabaya"),
    (["bandung"], "Bandung"),
    (["semarang"], "Semarang"),
    (["tangerang"], "Tangerang"),
    (["bekasi"], "Bekasi"),
    (["denpasar"], "Denpasar"),
    (["medan"], "Medan"),
]

# Group lists used by the per-group reports.
EXPERIENCE_GROUPS = ["Fresh Graduate", "Junior", "Mid", "Senior", "Unknown"]
FOUR_GROUPS = ["Fresh Graduate", "Junior", "Mid", "Senior"]
EDUCATION_LEVELS = ["Apa Saja", "SD", "SMA/SMK", "D3", "S1", "S2", "Unknown"]
FOUR_EDUCATION_LEVELS = ["SMA/SMK", "D3", "S1", "S2"]
