SELECT object_name, payload FROM {{landed_files}}
