"""Discovery, parsing and validation of the JSON files sent by branches."""
