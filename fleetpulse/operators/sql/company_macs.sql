SELECT DISTINCT fk_empresa AS id_empresa, mac_addres AS mac
FROM displays
WHERE fk_empresa IS NOT NULL AND mac_addres IS NOT NULL
