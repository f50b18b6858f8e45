FROM {{silver_stage bronze_pages=bronze_of_finished_fetches}}
