SELECT revision_id, status, converted.lon AS lon, converted.lat AS lat FROM converted_revisions
