SELECT * FROM $catalog
