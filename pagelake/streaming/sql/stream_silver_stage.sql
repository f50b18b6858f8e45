FROM {{silver_stage}}
