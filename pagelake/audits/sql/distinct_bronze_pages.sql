SELECT DISTINCT * FROM bronze_pages
