"""Sources of change data and schemas: topics, landing directories, schema files and the schema registry."""
