"""DuckDB reference queries that the tests use to verify the clinic's Spark jobs."""

_BILLS_CTE = """
bills AS (
    SELECT DISTINCT seq AS bill_id, patient_id, amount AS total_amount, payment_status
    FROM requests
    WHERE kind = 'add_bill' AND patient_id IS NOT NULL AND amount IS NOT NULL
)"""

_COSTS_CTE = """
costs AS (
    SELECT patient_id, sum(treatment_cost) AS cost, max(appointment_date) AS last_treated
    FROM treatments JOIN appointments USING (appointment_id)
    GROUP BY patient_id
)"""


def _build_bookings_cte(kinds: str, order_by: str = "seq") -> str:
    return f"""
booking_requests AS (
    SELECT DISTINCT
        seq, kind, received_at, patient_id, doctor_id, slot_time, treatment_type_id,
        treatment_cost, notes,
        CASE
            WHEN (patient_id IN (SELECT patient_id FROM patients)) IS NOT TRUE THEN 'bad_patient'
            WHEN kind = 'book_treat' AND (
                (treatment_type_id IN (SELECT treatment_type_id FROM treatment_types)) IS NOT TRUE
                OR treatment_cost IS NULL
            ) THEN 'bad_treatment'
        END AS fault
    FROM requests
    WHERE kind IN ({kinds})
),
queued AS (
    SELECT *, 1 + count(CASE WHEN fault IS NULL THEN 1 END) OVER (
        PARTITION BY doctor_id, slot_time ORDER BY {order_by}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS place
    FROM booking_requests
),
free_slots AS (
    SELECT slot_id, doctor_id, slot_time,
        row_number() OVER (PARTITION BY doctor_id, slot_time ORDER BY slot_id) AS place
    FROM slots
    WHERE NOT is_booked
),
judged AS (
    SELECT queued.*,
        if(slot_id IS NULL, 'no_slot', fault) AS reason,
        slot_id IS NOT NULL AND fault IS NULL AS accepted,
        if(fault IS NULL, slot_id, NULL) AS slot_id
    FROM queued LEFT JOIN free_slots USING (doctor_id, slot_time, place)
),
bookings AS (
    SELECT *,
        if(accepted, count(slot_id) OVER (ORDER BY seq), NULL) AS nth,
        nth + (SELECT coalesce(max(appointment_id), 0) FROM appointments) AS appointment_id
    FROM judged
)"""


PLAIN_BOOKING_DECISIONS = f"""
WITH {_build_bookings_cte("'book'")}
SELECT seq, accepted, reason,
    CASE
        WHEN accepted THEN 'Appointment successfully booked.'
        WHEN reason = 'no_slot' THEN 'No available slot for the doctor at the specified time.'
    END AS message,
    slot_id AS taken_slot_id, appointment_id
FROM bookings
"""

BOOKING_DECISIONS_BY_ARRIVAL = f"""
WITH {_build_bookings_cte("'book'", "received_at, seq")}
SELECT seq, accepted, reason, slot_id FROM bookings
"""

TREATMENT_BOOKING_DECISIONS = f"""
WITH {_build_bookings_cte("'book_treat'")}
SELECT seq, accepted, reason,
    if(
        accepted,
        'Appointment and treatment successfully booked.',
        'Transaction failed. Changes have been rolled back.'
    ) AS message,
    slot_id, appointment_id,
    nth + (SELECT coalesce(max(treatment_id), 0) FROM treatments) AS treatment_id
FROM bookings
"""

BOOKED_TREATMENTS = f"""
WITH {_build_bookings_cte("'book_treat'")}
SELECT nth + (SELECT coalesce(max(treatment_id), 0) FROM treatments) AS treatment_id,
    appointment_id, treatment_type_id, treatment_cost, notes
FROM bookings
WHERE accepted
"""

APPOINTMENTS_AFTER_BOOKING = f"""
WITH {_build_bookings_cte("'book', 'book_treat'")}
SELECT *, NULL::BIGINT AS seq FROM appointments
UNION ALL
SELECT appointment_id, patient_id, doctor_id, slot_time, 'Scheduled',
    if(kind = 'book_treat', slot_id, NULL), seq
FROM bookings
WHERE accepted
"""

_FINAL_BILLS_CTE = f"""{_build_bookings_cte("'book', 'book_treat'")}, {_COSTS_CTE},
events AS (
    SELECT seq, kind, patient_id, treatment_cost, NULL AS amount
    FROM bookings
    WHERE accepted AND kind = 'book_treat'
    UNION
    SELECT seq, kind, patient_id, 0, amount
    FROM requests SEMI JOIN patients USING (patient_id)
    WHERE kind IN ('make_bill', 'add_bill')
),
totals AS (
    SELECT events.*,
        coalesce(cost, 0) + sum(treatment_cost) OVER (PARTITION BY patient_id ORDER BY seq) AS due,
        if(abs(due) <= 99999999.99, due, NULL) AS billable
    FROM events LEFT JOIN costs USING (patient_id)
),
raised AS (
    SELECT seq, patient_id, if(kind = 'make_bill', billable, amount) AS first_amount
    FROM totals
    WHERE kind <> 'book_treat' AND first_amount IS NOT NULL
),
final_bills AS (
    SELECT raised.*, coalesce(arg_max(billable, later.seq), first_amount) AS amount,
        count(later.seq) AS refreshes
    FROM raised LEFT JOIN totals AS later
        ON later.patient_id = raised.patient_id AND later.seq > raised.seq
        AND kind = 'book_treat' AND billable IS NOT NULL
    GROUP BY raised.seq, raised.patient_id, first_amount
)"""

BILL_HISTORIES = f"""
WITH {_FINAL_BILLS_CTE}
SELECT row_number() OVER (ORDER BY seq) AS bill_id, seq, patient_id,
    if(kind = 'make_bill', 'Pending', asked.payment_status) AS payment_status,
    first_amount::DECIMAL(10, 2) AS issued_amount, amount::DECIMAL(10, 2) AS total_amount,
    refreshes AS refresh_count
FROM final_bills JOIN (SELECT DISTINCT seq, kind, payment_status FROM requests) asked USING (seq)
"""

BILLING_AFTER_ALL_REQUESTS = f"""
WITH {_FINAL_BILLS_CTE}
SELECT patient_id, patient_name,
    (SELECT count(*) FROM bookings b WHERE accepted AND b.patient_id = p.patient_id)
        AS new_appointments,
    (SELECT count(*) FROM final_bills b WHERE b.patient_id = p.patient_id) AS bill_count,
    (SELECT coalesce(sum(amount), 0) FROM final_bills b WHERE b.patient_id = p.patient_id)
        AS total_billing
FROM patients p
"""

NEXT_FREE_SLOT_DECISIONS = """
WITH RECURSIVE wanted AS (
    SELECT *, slot_time::DATE AS day,
        (patient_id IN (SELECT patient_id FROM patients)) IS TRUE AS known,
        row_number() OVER (PARTITION BY doctor_id, slot_time::DATE ORDER BY seq) AS turn
    FROM (SELECT DISTINCT seq, patient_id, doctor_id, slot_time FROM requests WHERE kind = 'book')
),
walk (doctor_id, day, turn, seq, offer, free) AS (
    SELECT doctor_id, slot_time::DATE, 0::BIGINT, NULL::BIGINT,
        NULL::STRUCT(starts TIMESTAMP, id BIGINT),
        list({'starts': slot_time, 'id': slot_id} ORDER BY slot_time, slot_id)
    FROM slots
    WHERE NOT is_booked
    GROUP BY 1, 2
    UNION ALL
    SELECT doctor_id, day, turn, seq, offer,
        list_filter(free, lambda s: NOT known OR s.id IS DISTINCT FROM offer.id)
    FROM (
        SELECT w.doctor_id, w.day, w.turn, w.seq, w.known, walk.free,
            list_filter(walk.free, lambda s: s.starts >= w.slot_time)[1] AS offer
        FROM walk JOIN wanted w
            ON (w.doctor_id, w.day, w.turn) = (walk.doctor_id, walk.day, walk.turn + 1)
    )
)
SELECT seq,
    CASE WHEN offer IS NULL THEN 'no_slot' WHEN NOT known THEN 'bad_patient' END AS reason,
    if(known, offer.id, NULL) AS slot_id,
    if(known, offer.starts, NULL) AS booked_time
FROM wanted LEFT JOIN walk USING (seq)
"""

SLOTS_MARKED_BOOKED = """
WITH used AS (SELECT DISTINCT slot_id, true AS in_use FROM appointments)
SELECT slot_id, doctor_id, slot_time, coalesce(in_use, slots.is_booked) AS is_booked,
    in_use IS TRUE AND slots.is_booked IS NOT TRUE AS changed
FROM slots LEFT JOIN used USING (slot_id)
"""

BACKFILLED_SLOT_IDS = """
WITH lacking AS (
    SELECT appointment_id, doctor_id, appointment_date AS slot_time,
        row_number() OVER (PARTITION BY doctor_id, appointment_date ORDER BY appointment_id) AS n
    FROM appointments
    WHERE slot_id IS NULL
),
unclaimed AS (
    SELECT *, row_number() OVER (PARTITION BY doctor_id, slot_time ORDER BY slot_id) AS n
    FROM slots ANTI JOIN appointments USING (slot_id)
    WHERE is_booked
)
SELECT appointment_id, slot_id, 'kept' AS outcome FROM appointments WHERE slot_id IS NOT NULL
UNION ALL
SELECT appointment_id, slot_id, if(slot_id IS NULL, 'unmatched', 'filled')
FROM lacking LEFT JOIN unclaimed USING (doctor_id, slot_time, n)
"""

BILL_DECISIONS = f"""
WITH {_COSTS_CTE},
judged AS (
    SELECT DISTINCT seq, patient_id, coalesce(cost, 0) AS due,
        CASE
            WHEN abs(due) > 99999999.99 THEN 'overflow'
            WHEN (patient_id IN (SELECT patient_id FROM patients)) IS NOT TRUE THEN 'bad_patient'
        END AS reason
    FROM requests LEFT JOIN costs USING (patient_id)
    WHERE kind = 'make_bill'
)
SELECT seq, patient_id, reason IS NULL AS accepted, reason,
    if(accepted, row_number() OVER (PARTITION BY reason ORDER BY seq), NULL) AS bill_id,
    if(accepted, due, NULL)::DECIMAL(10, 2) AS total_amount,
    'Bill generated with total amount: ₹' || total_amount AS message
FROM judged
"""

REFRESHED_BILLS = f"""
WITH {_BILLS_CTE}, {_COSTS_CTE},
judged AS (
    SELECT *,
        CASE
            WHEN (last_treated >= '2025-06-01') IS NOT TRUE THEN 'untouched'
            WHEN abs(cost) > 99999999.99 THEN 'overflow'
            ELSE 'refreshed'
        END AS outcome
    FROM bills LEFT JOIN costs USING (patient_id)
)
SELECT bill_id, patient_id,
    if(outcome = 'refreshed', cost, total_amount)::DECIMAL(10, 2) AS total_amount,
    payment_status, outcome
FROM judged
"""

PATIENT_GROUPS = """
WITH RECURSIVE people AS (
    SELECT patient_id, dob, lower(trim(patient_name, ' ')) AS name,
        lower(trim(contact_info, ' ')) AS contact
    FROM patients
),
links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM people a JOIN people b USING (dob, name) WHERE name <> ''
    UNION
    SELECT a.patient_id, b.patient_id
    FROM people a JOIN people b USING (contact) WHERE contact LIKE '%@%'
),
reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = reached
)
SELECT patient_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY patient_id
"""

APPOINTMENT_DETAILS = """
SELECT appointment_id, patient_name, doctor_name, specialty, appointment_date, appointment_status
FROM appointments JOIN patients USING (patient_id) JOIN doctors USING (doctor_id)
"""

BILLING_PER_PATIENT = f"""
WITH {_BILLS_CTE}
SELECT patient_id, patient_name, coalesce(sum(total_amount), 0) AS total_billing
FROM patients LEFT JOIN bills USING (patient_id)
GROUP BY ALL
"""

TREATMENTS_BY_DOCTOR = """
SELECT doctor_name, patient_name, appointment_date, treatment_name, treatment_cost, notes
FROM doctors
JOIN appointments USING (doctor_id)
JOIN patients USING (patient_id)
JOIN treatments USING (appointment_id)
JOIN treatment_types USING (treatment_type_id)
WHERE doctor_id = 1
"""

SLOT_CONFLICTS = """
WITH uses AS (
    SELECT slot_id, appointment_id, is_booked,
        a.doctor_id <> s.doctor_id OR appointment_date <> slot_time AS differs
    FROM slots s JOIN appointments a USING (slot_id)
)
SELECT slot_id, 'double_booked' AS problem, count(*) AS appointment_count,
    min(appointment_id) AS first_appointment_id
FROM uses GROUP BY slot_id HAVING count(*) > 1
UNION ALL
SELECT slot_id, 'not_marked', count(*), min(appointment_id)
FROM uses WHERE is_booked IS NOT TRUE GROUP BY slot_id
UNION ALL
SELECT slot_id, 'mismatch', count(*), min(appointment_id) FROM uses WHERE differs GROUP BY slot_id
"""

DOCTOR_UTILISATION = """
WITH facts AS (
    SELECT doctor_id, slot_time AS moment, slot_id, is_booked FROM slots
    UNION ALL BY NAME
    SELECT doctor_id, appointment_date AS moment, appointment_id, appointment_status
    FROM appointments
    UNION ALL BY NAME
    SELECT doctor_id, appointment_date AS moment, treatment_cost
    FROM appointments JOIN treatments USING (appointment_id)
)
SELECT doctor_id, strftime(moment, '%Y-%m') AS work_month,
    count(slot_id) AS slot_count,
    count(*) FILTER (is_booked) AS booked_slots,
    booked_slots / nullif(slot_count, 0) AS utilisation,
    count(appointment_id) AS appointment_count,
    count(*) FILTER (lower(appointment_status) = 'cancelled') AS cancelled_count,
    coalesce(sum(treatment_cost), 0) AS revenue
FROM facts SEMI JOIN doctors USING (doctor_id)
GROUP BY 1, 2
"""

BILLING_RECONCILIATION = f"""
WITH {_BILLS_CTE}, {_COSTS_CTE}
SELECT patient_id,
    coalesce(any_value(cost), 0) AS lifetime_cost,
    coalesce(sum(total_amount), 0) AS billed_total,
    coalesce(sum(total_amount) FILTER (lower(payment_status) IN ('unpaid', 'pending')), 0)
        AS open_total,
    billed_total - lifetime_cost AS overbilled,
    arg_max(total_amount, bill_id) AS latest_amount,
    (latest_amount <> lifetime_cost) IS TRUE AS is_stale
FROM patients LEFT JOIN costs USING (patient_id) LEFT JOIN bills USING (patient_id)
GROUP BY patient_id
"""

PATIENT_COST_HISTORY = """
SELECT treatment_id, patient_id,
    sum(treatment_cost) OVER (PARTITION BY patient_id ORDER BY treatment_id) AS running_total,
    abs(running_total) <= 99999999.99 AS fits_bill
FROM treatments JOIN appointments USING (appointment_id)
"""

TREATMENT_COST_VARIANCE = """
SELECT doctor_id, treatment_type_id,
    count(*) AS treatment_count,
    sum(treatment_cost) AS charged_total,
    (count(*) * standard_cost)::DECIMAL(38, 2) AS standard_total,
    charged_total - standard_total AS difference,
    count(*) FILTER (treatment_cost > standard_cost) AS above_standard
FROM treatments JOIN appointments USING (appointment_id)
JOIN treatment_types USING (treatment_type_id)
GROUP BY doctor_id, treatment_type_id, standard_cost
"""

UNMET_BOOKING_DEMAND = f"""
WITH {_build_bookings_cte("'book', 'book_treat'")},
days AS (
    SELECT doctor_id, slot_time::DATE AS work_date, count(slot_id) AS booked,
        count(*) FILTER (reason = 'no_slot') AS turned_away
    FROM bookings SEMI JOIN doctors USING (doctor_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM free_slots s ANTI JOIN bookings USING (slot_id)
    WHERE s.doctor_id = days.doctor_id AND s.slot_time::DATE = work_date
) AS still_free
FROM days
WHERE turned_away > 0 AND work_date IS NOT NULL
"""

LEAKED_SLOTS = f"""
WITH {_build_bookings_cte("'book'")},
unchecked AS (
    SELECT *, row_number() OVER (PARTITION BY doctor_id, slot_time ORDER BY seq) AS place
    FROM booking_requests
)
SELECT slot_id, doctor_id, slot_time, seq, patient_id
FROM unchecked JOIN free_slots USING (doctor_id, slot_time, place)
WHERE fault = 'bad_patient'
"""

REPEATED_TREATMENTS = """
SELECT min(treatment_id) AS treatment_id, appointment_id, count(*) - 1 AS repeats,
    sum(treatment_cost) - treatment_cost AS overcharged
FROM treatments
GROUP BY appointment_id, treatment_type_id, treatment_cost, notes
HAVING repeats > 0
"""

PATIENT_DIRECTORY = """
SELECT 'patient' AS entry_type, patient_id AS entry_id, patient_name AS full_name,
    contact_info AS contact
FROM patients
"""

APPOINTMENTS_WITHOUT_SLOT = (
    "SELECT * EXCLUDE (slot_id) FROM appointments WHERE slot_id IS NULL"
)

REQUESTED_FREE_SLOTS = """
SELECT slot_id, doctor_id, slot_time
FROM slots s
WHERE NOT is_booked AND EXISTS (
    SELECT 1 FROM requests r
    WHERE kind IN ('book', 'book_treat') AND r.doctor_id = s.doctor_id AND r.slot_time = s.slot_time
)
"""

FIRST_FREE_SLOTS = """
SELECT doctor_id, slot_time, slot_id
FROM slots
WHERE NOT is_booked
QUALIFY row_number() OVER (PARTITION BY doctor_id, slot_time ORDER BY slot_id) = 1
"""

PATIENT_CHARGES = """
SELECT treatment_id, appointment_id, patient_id, treatment_cost
FROM treatments JOIN appointments USING (appointment_id)
"""

PATIENT_COSTS = f"""
WITH {_COSTS_CTE}
SELECT patient_id, coalesce(cost, 0) AS lifetime_cost
FROM patients LEFT JOIN costs USING (patient_id)
"""

COSTLIEST_PATIENTS = (
    f"FROM ({PATIENT_COSTS}) ORDER BY lifetime_cost DESC, patient_id LIMIT 5"
)

BILLABLE_COSTS = f"""
SELECT patient_id, try_cast(lifetime_cost AS DECIMAL(10, 2)) AS total_amount FROM ({PATIENT_COSTS})
"""

BILL_NOTICES = f"""
SELECT patient_id, 'Bill generated with total amount: ₹' || total_amount AS message
FROM ({BILLABLE_COSTS})
WHERE total_amount IS NOT NULL
"""

PATIENT_BILLS = f"""
WITH {_BILLS_CTE}
SELECT patient_id, patient_name, bill_id, total_amount, payment_status
FROM patients LEFT JOIN bills USING (patient_id)
"""

NUMBERED_BILLS = f"""
WITH {_BILLS_CTE}
SELECT bill_id AS seq, row_number() OVER (ORDER BY bills.bill_id) AS bill_id, patient_id,
    total_amount, payment_status
FROM bills
"""
