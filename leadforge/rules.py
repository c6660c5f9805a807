"""Business rule tables used by extraction, cleaning, scoring and display.

Every table is plain data so a caller can pass a different one to the operators.
"""

from datetime import date

# Reference date for recency and for estimated publication dates.
DEFAULT_AS_OF = date(2024, 6, 30)

# Funding rounds recognised in card text, tried in this order.
ROUNDS = [
    "Pre-Seed",
    "Seed",
    "Pre-Series A",
    "Series A",
    "Series B",
    "Series C",
    "Series D",
    "Series E",
    "Bridge",
    "Angel",
    "Venture",
    "Growth",
]

# Cities recognised in card text, tried in this order.
CITIES = [
    "Mumbai",
    "Delhi",
    "Bangalore",
    "Bengaluru",
    "Hyderabad",
    "Chennai",
    "Pune",
    "Kolkata",
    "Ahmedabad",
    "Jaipur",
    "Noida",
    "Gurugram",
    "Gurgaon",
    "Surat",
    "Indore",
    "Chandigarh",
    "Kochi",
    "Lucknow",
]

# Exact, case-sensitive city aliases applied during cleaning.
CITY_ALIASES = {
    "Bengaluru": "Bangalore",
    "Gurugram": "Gurgaon",
    "New Delhi": "Delhi",
    "Delhi NCR": "Delhi",
    "NCR": "Delhi",
}

# Phrases that introduce investor names in card text, tried in this order.
INVESTOR_TRIGGERS = ["led by", "backed by", "participated by", "investors include", "investment from"]

# Sector tokens looked for in article URLs, in this order of preference per token.
URL_SECTOR_TOKENS = [
    "fintech",
    "saas",
    "healthtech",
    "edtech",
    "ecommerce",
    "logistics",
    "mobility",
    "ai",
    "ml",
    "consumer",
    "banking",
    "insurance",
    "payments",
    "retail",
    "gaming",
    "crypto",
    "blockchain",
    "agritech",
    "foodtech",
    "travel",
    "realestate",
    "proptech",
    "climate",
    "cleantech",
    "energy",
]

# URL tokens written in upper case when used as a sector label.
UPPER_CASE_TOKENS = {"ai", "ml"}

# Sector categories and their lower-case substring keys, in matching order.
SECTOR_KEYS = [
    ("Fintech", ["fintech", "payments", "banking", "insur", "lending"]),
    ("SaaS", ["saas", "software", "enterprise", "b2b"]),
    ("Healthtech", ["health", "medtech", "pharma", "hospital"]),
    ("AI/ML", ["ai", "ml", "artificial intelligence", "machine learning"]),
    ("Edtech", ["edtech", "education", "e-learning"]),
    ("E-commerce", ["ecommerce", "e-commerce", "marketplace", "retail"]),
    ("Consumer", ["consumer", "d2c"]),
    ("Foodtech", ["food", "foodtech", "restaurant", "delivery"]),
    ("Logistics", ["logistics", "supply", "wareh"]),
    ("Mobility", ["mobility", "transport", "ev", "ride"]),
    ("Travel", ["travel", "hospitality"]),
    ("Proptech", ["proptech", "real estate", "realestate"]),
    ("Climate", ["climate", "clean", "energy"]),
    ("Agritech", ["agri", "agritech", "farming"]),
    ("Gaming", ["gaming", "games"]),
    ("Media", ["media", "content"]),
]
OTHER_SECTOR = "Other"

# Amount texts that mean "no amount" (compared after trim and lower-case).
UNDISCLOSED_AMOUNTS = ["", "undisclosed", "not disclosed", "n/a", "na"]

# Rupees to US dollar millions for crore-like amounts.
INR_CRORE_TO_USD_MN = "0.12"

# Rule points for the lead label.
PRIORITY_SECTORS = ["Fintech", "SaaS", "Healthtech", "AI/ML"]
STRONG_ROUNDS = ["Series A", "Series B", "Series C"]
EARLY_ROUNDS = ["Seed", "Angel"]
HIGH_POINTS = 7
MEDIUM_POINTS = 4

# Defaults given to missing raw values during cleaning.
DEFAULT_INVESTORS = "Unknown"
DEFAULT_CITY = "Unknown"
DEFAULT_ROUND = "Undisclosed"
DEFAULT_NAME = "Unknown Startup"

# Paging limits of the lead list.
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# HTTP statuses that mean the crawler was blocked.
BLOCKED_STATUSES = [403, 429]
# A primary source yielding fewer records than this is replaced by the secondary.
MIN_PRIMARY_RECORDS = 5
