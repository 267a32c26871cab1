SELECT * FROM clinic_data WHERE city IN ('Varnapet', 'Oskeldi', 'Tirumbra')
