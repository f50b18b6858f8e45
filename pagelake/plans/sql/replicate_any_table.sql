SELECT * FROM bronze_pages
