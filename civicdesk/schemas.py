"""Input schemas and published table names.

Published names use the French terms familiar to their consumers: demande = request, commune = municipality,
quartier = district, statut = status, annee = year, mois = month, jour_semaine = weekday.
"""

UPLOAD_FILES = "file_id bigint, file_name string, received_at timestamp, content string"

COLLECTION = "_id string, doc string"

# Ordering key across all delivered documents: timestamp, number or name of the file or document, and position.
STAMP = "struct<at: timestamp, number: bigint, name: string, pos: int>"

# Storage schema used by the jobs. Adds the stamp of the document that set each member, and per-key live feed totals.
TRACKED_COLLECTION = f"{COLLECTION}, stamps map<string, {STAMP}>, n_deliveries bigint, last_sent_at timestamp"

REQUEST_FEED = "feed_id bigint, sent_at timestamp, doc string"

# The union of all source document schemas; most fields are null in any given document.
REQUEST_DOCS = """
    _id string, request_id string, ref string, id string,
    event struct<id string, timestamp bigint, payload struct<type string, commune string, quartier string>>,
    type string, type_demande string, service string, category string, service_type string,
    city string, location struct<commune string>, localisation string, district string,
    created_at string, event_date string, date_creation string, created string,
    date_signalement string, date string,
    status string, statut string, state string, comment string
"""

RAW_REQUESTS = """
    id string, type string, commune string, quartier string, date string,
    latitude double, longitude double, statut string, source_donnees string, date_ingestion timestamp
"""

# Columns added to the raw zone and the request table when repairs are enabled.
REPAIR_FLAGS = ("_id", "date_recovered", "status_repaired")

COMMUNE_REGISTRY = """
    commune_id bigint, commune string, region_name string, population bigint,
    latitude double, longitude double
"""

CLEANED_COLUMNS = (
    "id",
    "date_demande",
    "type_service",
    "commune",
    "quartier",
    "latitude",
    "longitude",
    "statut",
    "source_donnees",
    "date_ingestion",
    "annee",
    "mois",
    "jour_semaine",
)

CLEANED_TABLE = "demandes_cleaned"
LOCATION_SUMMARY_TABLE = "stats_type_localisation"
MONTHLY_SUMMARY_TABLE = "stats_temporelles"
PUBLISHED_TABLES = (CLEANED_TABLE, LOCATION_SUMMARY_TABLE, MONTHLY_SUMMARY_TABLE)
