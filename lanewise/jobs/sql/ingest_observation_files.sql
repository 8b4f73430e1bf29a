SELECT * EXCLUDE (arrived_at) FROM {{validated_lines}}
