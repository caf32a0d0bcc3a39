SELECT object_name, created, size_bytes, load_order FROM {{list_new_objects}}
