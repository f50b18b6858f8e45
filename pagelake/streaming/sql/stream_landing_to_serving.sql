FROM {{silver_stage bronze_pages=stamped_bronze_rows}}
